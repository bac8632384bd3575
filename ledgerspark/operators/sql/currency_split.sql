WITH
-- @typed_feeds
, rows AS (
    SELECT date_trunc('month', t.on_date)::DATE AS month_start, substr(a.account_number, 1, 5) AS ledger_account,
           a.char_type, a.currency_code IN ('810', '643') AS is_rub, t.debet_amount_rub, t.credit_amount_rub
    FROM turnover t JOIN accounts a ON a.account_rk = t.account_rk
     AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
)
SELECT month_start, ledger_account, char_type,
       CAST(sum(CASE WHEN is_rub THEN debet_amount_rub ELSE 0 END) AS DECIMAL(23,8)) AS deb_rub,
       CAST(sum(CASE WHEN NOT is_rub THEN debet_amount_rub ELSE 0 END) AS DECIMAL(23,8)) AS deb_val,
       CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) AS deb_total,
       CAST(sum(CASE WHEN is_rub THEN credit_amount_rub ELSE 0 END) AS DECIMAL(23,8)) AS cre_rub,
       CAST(sum(CASE WHEN NOT is_rub THEN credit_amount_rub ELSE 0 END) AS DECIMAL(23,8)) AS cre_val,
       CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) AS cre_total
FROM rows GROUP BY ALL
