WITH
-- @typed_feeds
SELECT oper_date,
       count(*) FILTER (WHERE feed_date - oper_date > 1) AS late_rows,
       count(*) AS all_rows,
       CAST(max(feed_date - oper_date) FILTER (WHERE feed_date - oper_date > 1) AS INTEGER) AS max_delay_days,
       min(feed_date) FILTER (WHERE feed_date - oper_date > 1) AS first_feed_date
FROM postings GROUP BY oper_date HAVING count(*) FILTER (WHERE feed_date - oper_date > 1) > 0
