WITH slots AS (
    SELECT DISTINCT week_start, threshold,
        unnest(['champions', 'loyal', 'at_risk_high_value', 'new_high_value', 'new', 'dormant', 'one_time_lapsing'])
            AS segment
    FROM sunday_segments JOIN complete_weeks USING (week_start)
    WHERE complete
)
SELECT week_start, segment, count(user_pseudo_id) AS customers, round(coalesce(sum(monetary), 0), 2) AS revenue,
    coalesce(avg(recency_days), 0) AS avg_recency_days, coalesce(avg(frequency), 0) AS avg_orders,
    coalesce(avg(monetary), 0) AS avg_spend, slots.threshold AS high_value_threshold
FROM slots LEFT JOIN sunday_segments USING (week_start, segment)
GROUP BY week_start, segment, slots.threshold
