-- The shop as the only property.
SELECT 0 AS property_id, * FROM mart_weekly_dimensions
