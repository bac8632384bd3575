WITH
-- @typed_feeds
SELECT b.on_date, b.account_rk, b.currency_rk AS feed_currency_rk,
       a.currency_rk AS account_currency_rk, a.data_actual_date AS account_from
FROM balances b JOIN accounts a
  ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
WHERE b.currency_rk <> a.currency_rk
