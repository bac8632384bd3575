-- Accounts the standard backfill refuses, with the reason.
WITH
-- @typed_feeds
, account_days AS (
    SELECT s.d AS on_date, a.account_rk
    FROM span_days s JOIN accounts a ON s.d BETWEEN a.data_actual_date AND a.data_actual_end_date
)
SELECT DISTINCT account_rk, 'overlapping_versions' AS reason
FROM account_days GROUP BY on_date, account_rk HAVING count(*) > 1
UNION ALL
SELECT account_rk, 'several_opening_rows' FROM opening GROUP BY account_rk HAVING count(*) > 1
