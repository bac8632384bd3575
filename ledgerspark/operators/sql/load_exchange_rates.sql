WITH
-- @typed_feeds
SELECT * FROM rates
