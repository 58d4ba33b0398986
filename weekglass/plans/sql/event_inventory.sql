SELECT event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM web_events
GROUP BY 1
