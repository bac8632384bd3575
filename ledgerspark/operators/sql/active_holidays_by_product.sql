WITH snapshot_dates AS (SELECT DATE '2019-06-30' AS as_of)
-- @loan_mart
SELECT product_rk, loan_holiday_type_cd, count(DISTINCT deal_rk) AS deals, count(*) AS mart_rows
FROM mart WHERE loan_holiday_type_cd IS NOT NULL GROUP BY ALL
