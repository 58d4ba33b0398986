-- The runs that a replay stores, with the number of their signals and snapshots.
SELECT 'week_' || week_start AS run_id, week_start, week_start + 6 AS week_end, 'replay' AS mode, revenue,
    critical AS n_critical, warning AS n_warning, watch AS n_watch, headline,
    critical + warning + watch + upside_signals AS anomaly_rows,
    (SELECT count(*) FROM shop_snapshots AS stored WHERE stored.week_start = run.week_start) AS snapshot_rows
FROM replay_weeks AS run
