SELECT property_id, week_start, dimension, dimension_value, takings.current_value, takings.previous_value,
    takings.change_pct, visits.change_pct AS sessions_change_pct, session_share AS segment_share_pct,
    if(takings.change_pct <= -5, 'warning', 'watch') AS severity
FROM segment_sizes
JOIN metric_changes AS takings USING (property_id, week_start, dimension, dimension_value)
JOIN metric_changes AS visits USING (property_id, week_start, dimension, dimension_value)
WHERE takings.metric = 'revenue' AND visits.metric = 'sessions' AND sessions >= 1000 AND session_share >= 5
    AND takings.previous_value > 0 AND visits.change_pct >= 20 AND takings.change_pct <= 2
