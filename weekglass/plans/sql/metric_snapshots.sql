SELECT property_id, week_start, dimension, dimension_value, metric, 'week_' || week_start AS run_id, value
FROM metric_values
WHERE previous_week_start IS NOT NULL AND traffic >= 100 AND value IS NOT NULL
