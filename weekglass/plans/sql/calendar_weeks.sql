WITH entries AS (SELECT calendar_date, calendar_date || ': ' || occasion AS entry FROM retail_calendar)
SELECT week_start, previous_week_start,
    (
        SELECT coalesce(string_agg(entry, ', ' ORDER BY calendar_date), '') FROM entries
        WHERE calendar_date BETWEEN week_start AND week_start + 6
    ) AS this_week,
    (
        SELECT coalesce(string_agg(entry, ', ' ORDER BY calendar_date), '') FROM entries
        WHERE calendar_date BETWEEN previous_week_start AND previous_week_start + 6
    ) AS previous_week
FROM complete_weeks
WHERE reported
