SELECT property_id, week_start,
    count(*) FILTER (direction = 'down' AND severity = 'critical') AS risks_critical,
    count(*) FILTER (direction = 'down' AND severity = 'warning') AS risks_warning,
    count(*) FILTER (direction = 'down' AND severity = 'watch') AS risks_watch,
    count(*) FILTER (direction = 'up' AND severity = 'critical') AS upside_critical,
    count(*) FILTER (direction = 'up' AND severity = 'warning') AS upside_warning,
    count(*) FILTER (direction = 'up' AND severity = 'watch') AS upside_watch
FROM property_calendar LEFT JOIN detect_anomalies USING (property_id, week_start)
WHERE previous_week_start IS NOT NULL
GROUP BY 1, 2
