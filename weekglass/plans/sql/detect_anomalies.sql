WITH pooled AS (
    SELECT graded.*, current_value, previous_value, metric_order
    FROM anomaly_severity AS graded
    JOIN metric_changes USING (property_id, week_start, dimension, dimension_value, metric)
    UNION ALL BY NAME
    SELECT *, 'traffic_vs_revenue' AS metric, 'divergence' AS rule, 'down' AS direction, false AS check_tracking,
        99 AS metric_order
    FROM traffic_revenue_divergence
), ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY property_id, week_start
        ORDER BY list_position(['critical', 'warning', 'watch'], severity), dimension != 'total',
            abs(segment_revenue_delta) DESC, abs(change_pct) DESC, dimension, dimension_value, metric_order
    ) AS place
    FROM pooled JOIN (
        SELECT property_id, week_start, dimension, dimension_value,
            round(current_value - previous_value, 2) AS segment_revenue_delta
        FROM metric_changes
        WHERE metric = 'revenue'
    ) USING (property_id, week_start, dimension, dimension_value)
), kept AS (
    SELECT * FROM ordered
    QUALIFY row_number() OVER (PARTITION BY property_id, week_start, dimension, dimension_value ORDER BY place)
        <= if(dimension = 'total', 6, 2)
)
SELECT property_id, week_start, dimension, dimension_value, metric, severity, rule, direction,
    row_number() OVER (PARTITION BY property_id, week_start ORDER BY place)::INTEGER AS signal_rank,
    row_number() OVER (PARTITION BY property_id, week_start, direction ORDER BY place)::INTEGER AS direction_rank,
    current_value, previous_value, change_pct, z_score, segment_revenue_delta, check_tracking
FROM kept
