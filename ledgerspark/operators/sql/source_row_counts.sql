WITH snapshot_dates AS (SELECT DATE '2019-06-30' AS as_of)
-- @loan_mart
SELECT (SELECT count(*) FROM deal_info) AS deal_count, (SELECT count(*) FROM loan_holiday) AS holiday_count,
       (SELECT count(*) FROM product) AS product_count, (SELECT count(*) FROM mart) AS dm_count
