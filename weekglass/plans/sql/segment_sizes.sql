-- For each real segment in both compared weeks: its lower volumes and its higher shares of the two.
SELECT property_id, report.week_start, segment.dimension, segment.dimension_value,
    min(segment.transactions) AS transactions, min(segment.sessions) AS sessions,
    min(segment.sessions_with_product_view) AS viewing, min(segment.sessions_with_add_to_cart) AS carting,
    min(segment.sessions_with_checkout) AS checking_out,
    max(if(segment.dimension = 'total', 1, segment.revenue / greatest(whole.revenue, 1))) * 100 AS revenue_share,
    max(if(segment.dimension = 'total', 1, segment.sessions / greatest(whole.sessions, 1))) * 100 AS session_share
FROM property_calendar AS report
JOIN property_weeks AS segment USING (property_id)
JOIN property_weeks AS whole USING (property_id)
WHERE segment.week_start IN (report.week_start, report.previous_week_start)
    AND whole.week_start = segment.week_start AND whole.dimension = 'total'
    AND segment.dimension_value NOT IN ('', '(not set)', '(none) / (none)')
    AND NOT contains(segment.dimension_value, '<Other>') AND NOT contains(segment.dimension_value, '(data deleted)')
GROUP BY ALL
HAVING count(*) = 2
