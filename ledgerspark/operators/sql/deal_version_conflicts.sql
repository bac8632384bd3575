WITH cur AS (
    SELECT * FROM deal_info
    WHERE effective_from_date <= DATE '2019-06-30' AND DATE '2019-06-30' <= coalesce(effective_to_date, DATE '9999-12-31')
)
SELECT deal_rk, count(*) AS current_rows,
       count(DISTINCT (deal_rk, effective_from_date, effective_to_date, agreement_rk, client_rk, department_rk,
                       product_rk, deal_type_cd, deal_start_date, deal_name, deal_num, deal_sum)) AS distinct_rows
FROM cur GROUP BY deal_rk HAVING count(*) >= 2
