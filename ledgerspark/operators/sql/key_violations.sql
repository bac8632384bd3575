-- Keys sent more than once in the balance and account feeds, with the number
-- of different rows (line_no ignored) sent under each.
WITH
-- @typed_feeds
SELECT 'balance_feed' AS feed, on_day AS key_date, account_rk, count(*) AS rows,
       count(DISTINCT (on_date, account_rk, currency_rk, balance_out)) AS distinct_values
FROM parsed_balances WHERE on_day IS NOT NULL
GROUP BY on_day, account_rk HAVING count(*) > 1
UNION ALL
SELECT 'account_versions', data_actual_date, account_rk, count(*),
       count(DISTINCT (data_actual_date, data_actual_end_date, account_rk, account_number,
                       char_type, currency_rk, currency_code))
FROM account_versions
GROUP BY data_actual_date, account_rk HAVING count(*) > 1
