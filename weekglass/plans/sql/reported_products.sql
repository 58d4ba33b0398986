-- The named products of each reported week and of the week that it is compared with.
SELECT report.week_start, sold.* EXCLUDE (week_start), sold.week_start = report.week_start AS is_current
FROM complete_weeks AS report
JOIN weekly_products AS sold ON sold.week_start IN (report.week_start, report.previous_week_start)
WHERE reported AND item_name NOT IN ('', '(not set)', '<Other>', '(data deleted)')
