WITH
-- @typed_feeds
SELECT p.oper_date, p.credit_account_rk, p.credit_amount, a.data_actual_date, a.char_type, a.currency_rk
FROM postings p LEFT JOIN accounts a
  ON a.account_rk = p.credit_account_rk AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
