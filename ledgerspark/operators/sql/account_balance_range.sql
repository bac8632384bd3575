WITH RECURSIVE
-- @typed_feeds
-- @balance_walk
SELECT on_date, account_rk, balance_out, balance_out_rub FROM walk
