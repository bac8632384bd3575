WITH
-- @typed_feeds
SELECT a.account_rk, a.data_actual_date, substr(a.account_number, 1, 5) AS ledger_account,
       c.chapter, c.ledger_account_name, c.start_date
FROM accounts a LEFT JOIN chart c ON CAST(c.ledger_account AS VARCHAR) = substr(a.account_number, 1, 5)
