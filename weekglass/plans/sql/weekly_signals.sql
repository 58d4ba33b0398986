-- Read shop_weeks for property_weeks.
SELECT * EXCLUDE (property_id),
    CASE metric
        WHEN 'aov' THEN 'Average order value'
        WHEN 'view_to_cart_rate' THEN 'Product view to cart rate'
        WHEN 'traffic_vs_revenue' THEN 'Traffic up, revenue not following'
        ELSE upper(metric[1]) || replace(metric[2:], '_', ' ')
    END AS metric_label,
    current_value - previous_value AS change_abs,
    direction_rank <= if(direction = 'down', 8, 5) AS in_payload
FROM detect_anomalies
