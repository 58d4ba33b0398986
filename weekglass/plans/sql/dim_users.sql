SELECT user_pseudo_id,
    min(session_date) AS first_seen,
    max(session_date) AS last_seen,
    count(*) AS sessions,
    sum(transactions)::BIGINT AS purchases,
    round(sum(revenue), 2) AS revenue,
    min(session_date) FILTER (transactions > 0) AS first_purchase_date,
    max(session_date) FILTER (transactions > 0) AS last_purchase_date,
    first(source ORDER BY session_start_ts, source) FILTER (source IS NOT NULL) AS first_source,
    first(medium ORDER BY session_start_ts, medium) FILTER (medium IS NOT NULL) AS first_medium,
    first(device ORDER BY session_start_ts, device) FILTER (device IS NOT NULL) AS first_device,
    first(country ORDER BY session_start_ts, country) FILTER (country IS NOT NULL) AS country,
    min(session_number) = 1 AS new_in_window
FROM stg_sessions
GROUP BY 1
