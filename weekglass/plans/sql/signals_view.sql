SELECT property_id, week_start, dimension, dimension_value, metric,
    row_number() OVER (PARTITION BY property_id ORDER BY week_start, signal_rank)::INTEGER AS position,
    severity, previous_value, current_value, change_pct
FROM detect_anomalies
WHERE severity != 'watch' AND direction = 'down'
