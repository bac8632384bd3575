WITH
-- @typed_feeds
, months AS (
    SELECT CAST(m AS DATE) AS month_start, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
    FROM generate_series(DATE '2018-01-01', DATE '2019-12-01', INTERVAL 1 MONTH) AS g(m)
)
SELECT m.month_start, substr(a.account_number, 1, 5) AS ledger_account,
       CAST(count(DISTINCT a.char_type) AS INTEGER) AS types, count(DISTINCT a.account_rk) AS accounts
FROM months m JOIN accounts a ON a.data_actual_date <= m.month_end AND a.data_actual_end_date >= m.month_start
GROUP BY ALL HAVING count(DISTINCT a.char_type) >= 2
