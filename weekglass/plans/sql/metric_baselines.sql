WITH histories AS (
    SELECT property_id, this.week_start, dimension, dimension_value, metric, current_value, previous_value,
        list(past.value ORDER BY past.week_index) AS baseline,
        list(past.value ORDER BY past.week_index) FILTER (past.week_index < this.week_index - 1) AS older
    FROM metric_changes AS this JOIN metric_values AS past USING (property_id, dimension, dimension_value, metric)
    WHERE in_both_weeks AND metric NOT LIKE 'new_user%' AND this.week_index - past.week_index BETWEEN 1 AND 4
    GROUP BY ALL
), centred AS (
    SELECT *, list_count(baseline)::INTEGER AS baseline_n, list_avg(baseline) AS baseline_mean,
        list_avg(older) AS older_mean
    FROM histories
), spread AS (
    -- Deviations are taken from the finished mean: a running variance is off by a digit on exact thresholds.
    SELECT *,
        list_sum(list_transform(baseline, lambda x: (x - baseline_mean) * (x - baseline_mean))) AS squares,
        list_sum(list_transform(older, lambda x: (x - older_mean) * (x - older_mean))) AS older_squares
    FROM centred
)
SELECT * EXCLUDE (baseline, older, older_mean, squares, older_squares),
    CASE WHEN baseline_n >= 3 AND list_unique(baseline) > 1
        THEN (current_value - baseline_mean) / sqrt(squares / (baseline_n - 1)) END AS z_score,
    CASE WHEN list_count(older) = 3 AND list_unique(older) > 1
        THEN (previous_value - older_mean) / sqrt(older_squares / 2) END AS z_prev
FROM spread
