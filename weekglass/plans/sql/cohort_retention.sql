WITH visits AS (
    SELECT *, date_trunc('week', min(session_date) OVER (PARTITION BY user_pseudo_id))::DATE AS cohort_week
    FROM stg_sessions
    WHERE user_pseudo_id IS NOT NULL
), cells AS (
    SELECT cohort_week, ((session_date - cohort_week) // 7)::INTEGER AS weeks_since,
        count(DISTINCT user_pseudo_id) AS active_users, count(DISTINCT user_pseudo_id) FILTER (purchased) AS buyers,
        sum(revenue) AS takings
    FROM visits
    GROUP BY 1, 2
)
SELECT cohort_week, weeks_since, cohort_users, active_users, buyers, active_users / cohort_users * 100 AS retention_pct,
    round(takings, 2) AS revenue,
    sum(takings) OVER (PARTITION BY cohort_week ORDER BY weeks_since) / cohort_users AS value_per_user
FROM cells
JOIN (SELECT cohort_week, count(DISTINCT user_pseudo_id) AS cohort_users FROM visits GROUP BY 1) USING (cohort_week)
