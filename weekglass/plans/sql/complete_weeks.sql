WITH weeks AS (
    SELECT date_trunc('week', session_date)::DATE AS week_start, count(DISTINCT session_date) AS days_in_data
    FROM stg_sessions
    GROUP BY 1
), numbered AS (
    SELECT week_start, (row_number() OVER (ORDER BY week_start) - 1)::INTEGER AS week_index,
        lag(week_start) OVER (ORDER BY week_start) AS previous_week_start
    FROM weeks
    WHERE days_in_data = 7
)
SELECT week_start, days_in_data, days_in_data = 7 AS complete, week_index, previous_week_start,
    previous_week_start IS NOT NULL AS reported
FROM weeks LEFT JOIN numbered USING (week_start)
