-- Each factor's effect is its change, valued at the other two in each of the six orders of changing them.
WITH pairs AS (
    SELECT property_id, report.week_start, prior.revenue AS previous_revenue, this.revenue,
        prior.sessions AS s0, this.sessions AS s1,
        prior.transactions / prior.sessions AS r0, this.transactions / this.sessions AS r1,
        prior.revenue / prior.transactions AS v0, this.revenue / this.transactions AS v1
    FROM property_calendar AS report
    JOIN property_weeks AS this USING (property_id, week_start)
    JOIN property_weeks AS prior USING (property_id, dimension)
    WHERE dimension = 'total' AND prior.week_start = previous_week_start
        AND least(prior.sessions, this.sessions, prior.transactions, this.transactions) > 0
)
SELECT property_id, week_start, previous_revenue,
    (s1 - s0) * (2 * r0 * v0 + r0 * v1 + r1 * v0 + 2 * r1 * v1) / 6 AS traffic_effect,
    (r1 - r0) * (2 * s0 * v0 + s0 * v1 + s1 * v0 + 2 * s1 * v1) / 6 AS order_rate_effect,
    (v1 - v0) * (2 * s0 * r0 + s0 * r1 + s1 * r0 + 2 * s1 * r1) / 6 AS order_value_effect,
    revenue
FROM pairs
