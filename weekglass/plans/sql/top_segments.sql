WITH changes AS (
    SELECT property_id, week_start, dimension, dimension_value,
        max(value) FILTER (metric = 'conversion_rate') AS conversion_rate,
        max(change_pct) FILTER (metric = 'revenue') AS revenue_change_pct,
        max(change_pct) FILTER (metric = 'sessions') AS sessions_change_pct,
        max(change_pct) FILTER (metric = 'transactions') AS transactions_change_pct,
        max(change_pct) FILTER (metric = 'conversion_rate') AS conversion_rate_change_pct
    FROM metric_changes
    GROUP BY ALL
)
SELECT property_id, week_start, dimension, dimension_value,
    row_number() OVER (
        PARTITION BY property_id, week_start, dimension
        ORDER BY if(dimension IN ('channel', 'device'), revenue, sessions) DESC, dimension_value
    )::INTEGER AS position,
    revenue, sessions, transactions, conversion_rate,
    revenue_change_pct, sessions_change_pct, transactions_change_pct, conversion_rate_change_pct
FROM property_weeks JOIN changes USING (property_id, week_start, dimension, dimension_value)
QUALIFY position <= CASE dimension WHEN 'total' THEN 0 WHEN 'device' THEN 5 WHEN 'campaign' THEN 6 ELSE 8 END
