SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, feed_date,
       count(*) AS copies
FROM posting_feed GROUP BY ALL HAVING count(*) > 1
