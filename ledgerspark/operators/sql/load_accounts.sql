WITH
-- @typed_feeds
SELECT * FROM accounts
