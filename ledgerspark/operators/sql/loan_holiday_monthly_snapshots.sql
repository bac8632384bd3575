WITH snapshot_dates AS (
    SELECT CAST(m - INTERVAL 1 DAY AS DATE) AS as_of
    FROM generate_series(DATE '2018-02-01', DATE '2020-01-01', INTERVAL 1 MONTH) AS g(m)
)
-- @loan_mart
SELECT as_of, deal_rk, effective_from_date, effective_to_date, agreement_rk, client_rk, department_rk, product_rk, product_name, deal_type_cd, deal_start_date, deal_name, deal_number, deal_sum, loan_holiday_type_cd, loan_holiday_start_date, loan_holiday_finish_date, loan_holiday_fact_finish_date, loan_holiday_finish_flg, loan_holiday_last_possible_date FROM mart
