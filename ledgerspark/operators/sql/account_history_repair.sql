-- Every valid day of every account with the version that started last, then runs of
-- consecutive days with equal values.
WITH
-- @typed_feeds
, account_days AS (
    SELECT day, a.* FROM (
        SELECT a.*, unnest(generate_series(data_actual_date::TIMESTAMP, data_actual_end_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
        FROM accounts a) a
    QUALIFY row_number() OVER (PARTITION BY account_rk, day ORDER BY data_actual_date DESC) = 1
),
numbered AS (
    SELECT *, date_diff('day', DATE '1900-01-01', day) - row_number() OVER (
        PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code ORDER BY day) AS run
    FROM account_days
)
SELECT min(day) AS data_actual_date, max(day) AS data_actual_end_date, account_rk, account_number, char_type,
       currency_rk, currency_code
FROM numbered GROUP BY account_rk, account_number, char_type, currency_rk, currency_code, run
