WITH
-- @typed_feeds
SELECT * FROM chart
