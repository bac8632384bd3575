SELECT d.deal_rk, d.effective_from_date AS deal_from, h.effective_from_date AS holiday_from,
       greatest(d.effective_from_date, h.effective_from_date) AS from_date,
       least(coalesce(d.effective_to_date, DATE '9999-12-31'), coalesce(h.effective_to_date, DATE '9999-12-31')) AS to_date,
       greatest(d.effective_from_date, h.effective_from_date)
         <= least(coalesce(d.effective_to_date, DATE '9999-12-31'), coalesce(h.effective_to_date, DATE '9999-12-31')) AS overlaps
FROM deal_info d JOIN loan_holiday h ON d.deal_rk = h.deal_rk
