WITH
-- @typed_feeds
SELECT s.d AS on_date, r.currency_rk, r.data_actual_date AS version_from, r.reduced_cource
FROM span_days s JOIN rates r ON s.d BETWEEN r.data_actual_date AND r.data_actual_end_date
