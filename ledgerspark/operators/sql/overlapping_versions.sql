WITH
-- @typed_feeds
SELECT 'accounts' AS source, a.account_rk AS key_rk, a.data_actual_date AS first_from,
       b.data_actual_date AS second_from,
       CAST(least(a.data_actual_end_date, b.data_actual_end_date) - b.data_actual_date + 1 AS INTEGER) AS overlap_days
FROM accounts a JOIN accounts b
  ON a.account_rk = b.account_rk AND a.data_actual_date < b.data_actual_date
 AND b.data_actual_date <= a.data_actual_end_date
UNION ALL
SELECT 'rates', a.currency_rk, a.data_actual_date, b.data_actual_date,
       CAST(least(a.data_actual_end_date, b.data_actual_end_date) - b.data_actual_date + 1 AS INTEGER)
FROM rates a JOIN rates b
  ON a.currency_rk = b.currency_rk AND a.data_actual_date < b.data_actual_date
 AND b.data_actual_date <= a.data_actual_end_date
WHERE a.data_actual_end_date IS NOT NULL AND b.data_actual_end_date IS NOT NULL
