WITH
-- @typed_feeds
SELECT * FROM turnover WHERE on_date = DATE '2018-01-15'
