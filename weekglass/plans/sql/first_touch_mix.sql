SELECT row_number() OVER (ORDER BY users DESC, source NULLS FIRST, medium NULLS FIRST)::INTEGER AS position, *
FROM (
    SELECT traffic_source.source AS source, traffic_source.medium AS medium, count(DISTINCT user_pseudo_id) AS users
    FROM web_events
    GROUP BY 1, 2
)
QUALIFY position <= 20
