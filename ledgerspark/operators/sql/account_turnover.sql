-- Daily turnover per account over 2018-2019, each leg joined leg by leg.
WITH
-- @typed_feeds
SELECT * FROM turnover
