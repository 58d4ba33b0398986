-- Every metric of a reported week beside its value in the previous week, if the segment was there.
SELECT this.*, this.value AS current_value, prior.value AS previous_value, prior.metric IS NOT NULL AS in_both_weeks,
    (this.value - prior.value) / nullif(prior.value, 0) * 100 AS change_pct,
    if(this.metric LIKE '%rate%' OR this.metric LIKE '%share%', this.value - prior.value, NULL) AS change_points
FROM metric_values AS this
LEFT JOIN metric_values AS prior
    ON (prior.property_id, prior.week_start, prior.dimension, prior.dimension_value, prior.metric)
        = (this.property_id, this.previous_week_start, this.dimension, this.dimension_value, this.metric)
WHERE this.previous_week_start IS NOT NULL
