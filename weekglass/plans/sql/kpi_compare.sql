SELECT property_id, week_start, previous_week_start, metric, current_value, previous_value, change_pct, change_points
FROM metric_changes
WHERE dimension = 'total' AND NOT contains(metric, '_to_')
