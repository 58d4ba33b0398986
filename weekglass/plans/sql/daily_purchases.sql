SELECT strptime(event_date, '%Y%m%d')::DATE AS day, count(*) FILTER (event_name = 'purchase') AS purchases,
    round(coalesce(sum(ecommerce.purchase_revenue) FILTER (event_name = 'purchase'), 0), 2) AS revenue
FROM web_events
GROUP BY 1
