WITH
-- @typed_feeds
, sided AS (
    SELECT oper_date, credit_account_rk AS account_rk, 'credit' AS side, credit_amount AS amount FROM postings
    UNION ALL
    SELECT oper_date, debit_account_rk, 'debit', debit_amount FROM postings
)
SELECT oper_date, account_rk, side, count(*) AS legs, CAST(sum(amount) AS DECIMAL(23,8)) AS amount
FROM sided s
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_rk = s.account_rk
                    AND s.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
GROUP BY oper_date, account_rk, side
