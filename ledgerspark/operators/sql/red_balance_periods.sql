-- Runs of consecutive days with a negative balance, from the day-by-day walk.
WITH RECURSIVE
-- @typed_feeds
-- @balance_walk
, red AS (
    SELECT *, date_diff('day', DATE '2000-01-01', on_date) - row_number() OVER (
        PARTITION BY account_rk ORDER BY on_date) AS run
    FROM walk WHERE balance_out < 0
)
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, CAST(count(*) AS INTEGER) AS days,
       min(balance_out) AS lowest_balance
FROM red GROUP BY account_rk, run
