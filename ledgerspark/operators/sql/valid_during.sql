WITH
-- @typed_feeds
SELECT * FROM accounts WHERE data_actual_date <= DATE '2018-03-31' AND data_actual_end_date >= DATE '2018-03-01'
