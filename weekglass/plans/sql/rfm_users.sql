SELECT user_pseudo_id, as_of, recency_days, frequency, monetary, segment
FROM sunday_segments
WHERE (SELECT max(day) FROM daily_purchases) - as_of BETWEEN 0 AND 6
