SELECT row_number() OVER (ORDER BY users DESC, device NULLS FIRST, country NULLS FIRST)::INTEGER AS position, *
FROM (
    SELECT device.category AS device, geo.country AS country, count(DISTINCT user_pseudo_id) AS users
    FROM web_events
    GROUP BY 1, 2
)
QUALIFY position <= 20
