WITH ruled AS (
    SELECT *,
        CASE
            WHEN sign(z_score) != sign(change_pct) THEN 'reverting_to_baseline'
            WHEN abs(z_prev) >= 2 AND sign(z_prev) != sign(change_pct) THEN 'reverting_to_baseline'
            WHEN abs(change_pct) >= 25 AND coalesce(abs(z_score) >= 2, true) THEN 'large_change'
            WHEN abs(change_pct) >= 15 AND coalesce(abs(z_score) >= 1.5, true) THEN 'notable_change'
            ELSE 'moderate_change'
        END AS rule
    FROM anomaly_candidates JOIN metric_baselines USING (property_id, week_start, dimension, dimension_value, metric)
    WHERE abs(change_pct) >= 10
)
SELECT property_id, week_start, dimension, dimension_value, metric, change_pct, z_score, z_prev,
    CASE rule WHEN 'large_change' THEN 'critical' WHEN 'notable_change' THEN 'warning' ELSE 'watch' END AS severity,
    rule, if(change_pct > 0, 'up', 'down') AS direction,
    dimension = 'total' AND metric NOT IN ('revenue', 'transactions', 'sessions', 'users') AND abs(change_pct) >= 50
        AS check_tracking
FROM ruled
