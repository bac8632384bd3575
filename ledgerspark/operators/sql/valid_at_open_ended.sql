SELECT * FROM deal_info
WHERE effective_from_date <= DATE '2019-06-30' AND DATE '2019-06-30' <= coalesce(effective_to_date, DATE '9999-12-31')
