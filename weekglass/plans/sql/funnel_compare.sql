SELECT property_id, week_start,
    ['Product view -> add to cart', 'Add to cart -> checkout', 'Checkout -> purchase'][metric_order - 7] AS step,
    current_value, previous_value, change_pct, change_points,
    coalesce(round(change_pct, 1) < 0, false) AND row_number() OVER (
        PARTITION BY property_id, week_start ORDER BY round(change_pct, 1) NULLS LAST, metric_order
    ) = 1 AS biggest_leak
FROM metric_changes
WHERE dimension = 'total' AND contains(metric, '_to_')
