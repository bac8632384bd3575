WITH
-- @typed_feeds
SELECT p.oper_date, p.debit_account_rk, p.debit_amount, r.reduced_cource AS rate,
       r.reduced_cource IS NULL AS rate_missing,
       CAST(p.debit_amount * coalesce(r.reduced_cource, 1) AS DECIMAL(23,8)) AS debit_amount_rub
FROM postings p
LEFT JOIN accounts a ON a.account_rk = p.debit_account_rk
 AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN rates r ON r.currency_rk = a.currency_rk
 AND p.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
