WITH measures AS (
    SELECT week_start, previous_week_start,
        unnest([
            'purchasers', 'orders', 'revenue', 'new_purchasers', 'returning_purchasers', 'revenue_from_new',
            'revenue_from_returning', 'returning_revenue_share_pct'
        ]) AS metric,
        unnest(if(orders IS NULL, [0, 0, 0, 0, 0, 0, 0, NULL], [
            purchasers, orders, revenue, new_purchasers, returning_purchasers, revenue_from_new,
            revenue_from_returning, returning_revenue_share_pct
        ])) AS value
    FROM complete_weeks LEFT JOIN weekly_customers USING (week_start)
)
SELECT this.week_start, this.metric, this.value AS current_value, prior.value AS previous_value,
    (this.value - prior.value) / nullif(prior.value, 0) * 100 AS change_pct,
    if(this.metric = 'returning_revenue_share_pct', this.value - prior.value, NULL) AS change_points
FROM measures AS this
JOIN measures AS prior ON prior.week_start = this.previous_week_start AND prior.metric = this.metric
