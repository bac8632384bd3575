WITH
-- @typed_feeds
SELECT on_date, account_rk, currency_rk, balance_out FROM balances
