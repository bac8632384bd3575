WITH snapshot_dates AS (SELECT DATE '2019-03-31' AS as_of UNION ALL SELECT DATE '2019-06-30')
-- @loan_mart
SELECT count(*) FILTER (WHERE as_of = DATE '2019-03-31') AS old_count,
       count(*) FILTER (WHERE as_of = DATE '2019-06-30') AS new_count
FROM mart
