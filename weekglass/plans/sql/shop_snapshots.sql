-- Read shop_weeks for property_weeks.
SELECT * FROM metric_snapshots
