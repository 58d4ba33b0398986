WITH marked AS (
    SELECT *, week_index - 1 IS DISTINCT FROM lag(week_index) OVER series AS starts
    FROM anomaly_severity JOIN property_calendar USING (property_id, week_start)
    WINDOW series AS (PARTITION BY property_id, dimension, dimension_value, metric, direction ORDER BY week_start)
), grouped AS (
    SELECT *, max(week_start) FILTER (starts) OVER series AS first_week
    FROM marked JOIN metric_baselines USING (property_id, week_start, dimension, dimension_value, metric)
    WINDOW series AS (PARTITION BY property_id, dimension, dimension_value, metric, direction ORDER BY week_start)
)
SELECT property_id, dimension, dimension_value, metric, direction, first_week, max(week_start) AS last_week,
    count(*) AS weeks,
    (arg_max(current_value, week_start) / arg_min(previous_value, week_start) - 1) * 100 AS change_pct
FROM grouped
GROUP BY ALL
HAVING weeks >= 2
