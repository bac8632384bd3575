-- Closing rouble balances on 2018-12-31 per ledger code, type and currency class.
WITH RECURSIVE
-- @typed_feeds
-- @balance_walk
SELECT substr(a.account_number, 1, 5) AS ledger_account, a.char_type,
       CASE WHEN a.currency_code IN ('810', '643') THEN 'rub' ELSE 'val' END AS currency_class,
       count(DISTINCT w.account_rk) AS accounts, CAST(sum(w.balance_out_rub) AS DECIMAL(23,8)) AS balance_out_rub
FROM walk w JOIN accounts a ON a.account_rk = w.account_rk
 AND DATE '2018-12-31' BETWEEN a.data_actual_date AND a.data_actual_end_date
WHERE w.on_date = DATE '2018-12-31'
GROUP BY ALL
