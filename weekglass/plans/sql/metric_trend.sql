SELECT property_id, metric, week_start,
    row_number() OVER (PARTITION BY property_id, metric ORDER BY week_start)::INTEGER AS position, value,
    value / coalesce(nullif(max(value) OVER (PARTITION BY property_id, metric), 0), 1) AS share_of_peak
FROM metric_snapshots
WHERE dimension = 'total'
    AND metric IN ('revenue', 'sessions', 'conversion_rate', 'aov', 'cart_to_checkout_rate', 'view_to_cart_rate')
