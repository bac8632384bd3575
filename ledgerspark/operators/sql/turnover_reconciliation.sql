WITH
-- @typed_feeds
, posted AS (
    SELECT oper_date AS on_date, coalesce(sum(credit_amount), 0) AS pc, coalesce(sum(debit_amount), 0) AS pd
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' GROUP BY 1
),
mart AS (
    SELECT on_date, sum(credit_amount) AS mc, sum(debet_amount) AS md FROM turnover GROUP BY 1
)
SELECT coalesce(p.on_date, m.on_date) AS on_date,
       CAST(coalesce(p.pc, 0) AS DECIMAL(23,8)) AS posted_credit, CAST(coalesce(m.mc, 0) AS DECIMAL(23,8)) AS mart_credit,
       CAST(coalesce(m.mc, 0) - coalesce(p.pc, 0) AS DECIMAL(23,8)) AS credit_gap,
       CAST(coalesce(p.pd, 0) AS DECIMAL(23,8)) AS posted_debit, CAST(coalesce(m.md, 0) AS DECIMAL(23,8)) AS mart_debit,
       CAST(coalesce(m.md, 0) - coalesce(p.pd, 0) AS DECIMAL(23,8)) AS debit_gap
FROM posted p FULL JOIN mart m ON p.on_date = m.on_date
