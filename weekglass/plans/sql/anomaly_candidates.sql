SELECT property_id, week_start, dimension, dimension_value, metric, change_pct, total_change_pct,
    if(dimension = 'total', NULL, change_pct - total_change_pct) AS gap_vs_total_pts,
    if(metric IN ('revenue', 'transactions', 'aov'), revenue_share, session_share) AS segment_share_pct
FROM metric_changes
JOIN segment_sizes USING (property_id, week_start, dimension, dimension_value)
JOIN (
    SELECT property_id, week_start, metric, change_pct AS total_change_pct FROM metric_changes WHERE dimension = 'total'
) USING (property_id, week_start, metric)
WHERE metric NOT LIKE 'new_user%' AND change_pct IS NOT NULL
    AND segment_share_pct >= 5 AND coalesce(abs(gap_vs_total_pts) >= 15, true)
    AND CASE
        WHEN metric IN ('revenue', 'transactions') THEN transactions >= 20
        WHEN metric = 'aov' THEN transactions >= 30
        WHEN metric = 'view_to_cart_rate' THEN viewing >= 300
        WHEN metric = 'cart_to_checkout_rate' THEN carting >= 150
        WHEN metric = 'checkout_to_purchase_rate' THEN checking_out >= 100
        ELSE sessions >= 1000
    END
