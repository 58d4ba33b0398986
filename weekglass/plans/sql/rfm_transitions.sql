SELECT this.week_start, coalesce(prior.segment, 'none') AS from_segment, this.segment AS to_segment,
    count(*) AS customers, round(sum(this.monetary - coalesce(prior.monetary, 0)), 2) AS revenue_added
FROM sunday_segments AS this
JOIN complete_weeks USING (week_start)
LEFT JOIN sunday_segments AS prior
    ON prior.week_start = previous_week_start AND prior.user_pseudo_id = this.user_pseudo_id
WHERE reported
GROUP BY 1, 2, 3
