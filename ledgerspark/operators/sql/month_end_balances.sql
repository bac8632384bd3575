-- Closing balances at each month end of 2018-2019, from the day-by-day walk.
WITH RECURSIVE
-- @typed_feeds
-- @balance_walk
SELECT on_date, account_rk, balance_out, balance_out_rub FROM walk
WHERE on_date = last_day(on_date)
