WITH
-- @typed_feeds
, foreign_days AS (
    SELECT s.d AS on_date, a.currency_rk, count(DISTINCT a.account_rk) AS accounts
    FROM span_days s JOIN accounts a ON s.d BETWEEN a.data_actual_date AND a.data_actual_end_date
    WHERE a.currency_code NOT IN ('810', '643')
    GROUP BY 1, 2
)
SELECT f.on_date, f.currency_rk, f.accounts FROM foreign_days f
WHERE NOT EXISTS (SELECT 1 FROM rates r WHERE r.currency_rk = f.currency_rk
                    AND f.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
                    AND r.reduced_cource IS NOT NULL)
