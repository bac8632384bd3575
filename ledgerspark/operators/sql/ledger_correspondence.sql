-- Every posting with one account version and one rate for each side, the ones that started last.
WITH
-- @typed_feeds
, lines AS (SELECT row_number() OVER () AS n, * FROM postings),
sides AS (
    SELECT n, side, account_number, r.reduced_cource
    FROM (SELECT n, 'debit' AS side, oper_date, debit_account_rk AS account_rk FROM lines
          UNION ALL SELECT n, 'credit', oper_date, credit_account_rk FROM lines) l
    LEFT JOIN accounts a ON a.account_rk = l.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    LEFT JOIN rates r ON r.currency_rk = a.currency_rk AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY n, side ORDER BY a.data_actual_date DESC, r.data_actual_date DESC) = 1
)
SELECT CAST(date_trunc('month', p.oper_date) AS DATE) AS month_start, substr(d.account_number, 1, 5) AS debit_ledger,
       substr(c.account_number, 1, 5) AS credit_ledger, count(*) AS postings,
       CAST(coalesce(sum(p.debit_amount * coalesce(d.reduced_cource, 1::DECIMAL(18,8))), 0) AS DECIMAL(23,8)) AS debit_amount_rub,
       CAST(coalesce(sum(p.credit_amount * coalesce(c.reduced_cource, 1::DECIMAL(18,8))), 0) AS DECIMAL(23,8)) AS credit_amount_rub
FROM lines p JOIN sides d ON d.n = p.n AND d.side = 'debit' JOIN sides c ON c.n = p.n AND c.side = 'credit'
GROUP BY 1, 2, 3
