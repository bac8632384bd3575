-- The loan-holiday mart at each date of snapshot_dates: current deals, each with
-- every current holiday of the deal and every current product (NULLs when none).
, cur_deals AS (
    SELECT s.as_of, d.* FROM snapshot_dates s JOIN deal_info d
      ON d.effective_from_date <= s.as_of AND s.as_of <= coalesce(d.effective_to_date, DATE '9999-12-31')
),
cur_holidays AS (
    SELECT s.as_of, h.* FROM snapshot_dates s JOIN loan_holiday h
      ON h.effective_from_date <= s.as_of AND s.as_of <= coalesce(h.effective_to_date, DATE '9999-12-31')
),
cur_products AS (
    SELECT s.as_of, p.* FROM snapshot_dates s JOIN product p
      ON p.effective_from_date <= s.as_of AND s.as_of <= coalesce(p.effective_to_date, DATE '9999-12-31')
),
mart AS (
    SELECT d.as_of, d.deal_rk,
           greatest(d.effective_from_date, h.effective_from_date, p.effective_from_date) AS effective_from_date,
           least(coalesce(d.effective_to_date, DATE '9999-12-31'), coalesce(h.effective_to_date, DATE '9999-12-31'),
                 coalesce(p.effective_to_date, DATE '9999-12-31')) AS effective_to_date,
           d.agreement_rk, d.client_rk, d.department_rk, d.product_rk, p.product_name, d.deal_type_cd,
           d.deal_start_date, d.deal_name, d.deal_num AS deal_number, d.deal_sum,
           h.loan_holiday_type_cd, h.loan_holiday_start_date, h.loan_holiday_finish_date,
           h.loan_holiday_fact_finish_date, h.loan_holiday_finish_flg, h.loan_holiday_last_possible_date
    FROM cur_deals d
    LEFT JOIN cur_holidays h ON h.as_of = d.as_of AND h.deal_rk = d.deal_rk
    LEFT JOIN cur_products p ON p.as_of = d.as_of AND p.product_rk = d.product_rk
)
