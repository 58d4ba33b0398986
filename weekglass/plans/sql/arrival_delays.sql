WITH timed AS (SELECT *, coalesce(event_server_timestamp_offset, 0) / 3600e6 AS hours FROM event_details)
SELECT *, events / sum(events) OVER (PARTITION BY week_start) * 100 AS events_pct
FROM (
    SELECT date_trunc('week', event_day)::DATE AS week_start,
        CASE WHEN hours <= 1 THEN 'on_time' WHEN hours <= 24 THEN 'within_a_day'
            WHEN hours <= 72 THEN 'within_three_days' ELSE 'later' END AS delay,
        count(*) AS events,
        round(coalesce(sum(ecommerce.purchase_revenue) FILTER (event_name = 'purchase'), 0), 2) AS revenue
    FROM timed
    GROUP BY 1, 2
)
