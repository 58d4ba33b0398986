WITH figures AS (
    SELECT week_start,
        max(current_value) FILTER (metric = 'revenue') AS revenue,
        max(change_pct) FILTER (metric = 'revenue') AS revenue_change_pct,
        (max(current_value) FILTER (metric = 'sessions'))::BIGINT AS sessions,
        max(current_value) FILTER (metric = 'conversion_rate') AS conversion_rate
    FROM weekly_kpi_report
    GROUP BY 1
), worded AS (
    SELECT week_start, direction, severity, direction_rank,
        list_position(['critical', 'warning', 'watch'], severity) AS grade,
        if(direction = 'down', ['CRITICAL RISK', 'WARNING', 'WATCH'], ['MAJOR UPSIDE', 'NOTABLE UPSIDE', 'UPSIDE'])
            AS tags,
        tags[grade]
            || printf(': %s %+.1f%% vs previous week', metric_label, round(change_pct, 1) + 0.0)
            || if(dimension = 'total', '', printf(' [%s: %s]', dimension, dimension_value))
            || if(rule = 'reverting_to_baseline', ' (returning to normal after an unusual week)', '')
            || if(check_tracking, ' - check tracking before acting', '') AS line
    FROM weekly_signals
)
SELECT week_start, revenue, revenue_change_pct, sessions, conversion_rate,
    count(*) FILTER (direction = 'down' AND severity = 'critical') AS critical,
    count(*) FILTER (direction = 'down' AND severity = 'warning') AS warning,
    count(*) FILTER (direction = 'down' AND severity = 'watch') AS watch,
    count(*) FILTER (direction = 'up') AS upside_signals,
    this_week AS events,
    coalesce(
        first(line ORDER BY grade, direction, direction_rank),
        printf('Stable week: revenue %+.1f%% vs previous week', round(revenue_change_pct, 1) + 0.0),
        'Stable week: revenue n/a vs previous week'
    ) AS headline
FROM figures JOIN calendar_weeks USING (week_start) LEFT JOIN worded USING (week_start)
GROUP BY week_start, revenue, revenue_change_pct, sessions, conversion_rate, this_week
