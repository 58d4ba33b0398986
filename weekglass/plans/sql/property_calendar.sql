-- The complete weeks of each property.
SELECT property_id, week_start, row_number() OVER in_order AS week_index,
    lag(week_start) OVER in_order AS previous_week_start
FROM property_weeks
WHERE dimension = 'total' AND days_in_data >= 7
WINDOW in_order AS (PARTITION BY property_id ORDER BY week_start)
