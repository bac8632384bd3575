WITH
-- @typed_feeds
SELECT * FROM opening
