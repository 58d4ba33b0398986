WITH moves AS (
    SELECT this.week_start, this.segment, this.customers, coalesce(prior.customers, 0) AS customers_previous_week,
        this.customers - coalesce(prior.customers, 0) AS customers_change, this.revenue AS revenue_to_date,
        this.avg_spend, this.avg_recency_days, this.high_value_threshold
    FROM rfm_segments AS this
    JOIN complete_weeks USING (week_start)
    LEFT JOIN rfm_segments AS prior ON prior.week_start = previous_week_start AND prior.segment = this.segment
    WHERE reported
)
SELECT *, row_number() OVER (
    PARTITION BY week_start
    ORDER BY abs(customers_change) DESC, list_position(
        ['champions', 'loyal', 'at_risk_high_value', 'new_high_value', 'new', 'dormant', 'one_time_lapsing'], segment
    )
) = 1 AS biggest_mover
FROM moves
