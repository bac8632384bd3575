WITH
-- @typed_feeds
SELECT * FROM currencies
