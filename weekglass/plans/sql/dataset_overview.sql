SELECT min(event_date) AS first_day, max(event_date) AS last_day, count(*) AS events,
    count(DISTINCT user_pseudo_id) AS users, count(*) FILTER (event_name = 'purchase') AS purchase_events,
    round(coalesce(sum(ecommerce.purchase_revenue) FILTER (event_name = 'purchase'), 0), 2) AS revenue
FROM web_events
