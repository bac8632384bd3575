WITH
-- @typed_feeds
SELECT * FROM accounts WHERE DATE '2018-06-30' BETWEEN data_actual_date AND data_actual_end_date
