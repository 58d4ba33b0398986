-- Read shop_weeks for property_weeks.
SELECT * EXCLUDE (property_id) FROM kpi_compare
