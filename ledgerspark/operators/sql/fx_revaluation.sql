-- Foreign-currency balances at month ends, from the day-by-day walk, at the rate of the day.
WITH RECURSIVE
-- @typed_feeds
-- @balance_walk
, day_rates AS (
    SELECT s.d, r.currency_rk, r.reduced_cource FROM span_days s
    JOIN rates r ON s.d BETWEEN r.data_actual_date AND r.data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY s.d, r.currency_rk ORDER BY r.data_actual_date DESC) = 1
)
SELECT w.on_date, w.account_rk, a.currency_rk, w.balance_out, w.balance_out_rub, r.reduced_cource AS rate,
       CAST(CAST(w.balance_out AS DECIMAL(19,4)) * coalesce(r.reduced_cource, 1::DECIMAL(18,8)) AS DECIMAL(23,8)) AS revalued_rub,
       CAST(CAST(CAST(w.balance_out AS DECIMAL(19,4)) * coalesce(r.reduced_cource, 1::DECIMAL(18,8)) AS DECIMAL(23,8))
            - w.balance_out_rub AS DECIMAL(23,8)) AS difference
FROM walk w
JOIN accounts a ON a.account_rk = w.account_rk AND w.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN day_rates r ON r.d = w.on_date AND r.currency_rk = a.currency_rk
WHERE w.on_date = last_day(w.on_date) AND a.currency_code NOT IN ('810', '643')
