WITH firsts AS (
    SELECT user_pseudo_id || '-' || ga_session_id AS session_key, user_pseudo_id, event_name AS step,
        list_position(['view_item', 'add_to_cart', 'begin_checkout', 'purchase'], event_name) AS place,
        min(event_timestamp) AS moment
    FROM event_details
    WHERE ga_session_id IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('week', session_date)::DATE AS week_start, this.step, count(*) AS sessions,
    count(*) FILTER (prior.step IS NULL) AS skipped, count(*) FILTER (prior.moment > this.moment) AS too_early,
    count(*) FILTER (prior.moment <= this.moment) / count(*) * 100 AS in_order_pct
FROM firsts AS this
JOIN stg_sessions AS visit
    ON visit.session_key IS NOT DISTINCT FROM this.session_key
    AND visit.user_pseudo_id IS NOT DISTINCT FROM this.user_pseudo_id
LEFT JOIN firsts AS prior
    ON prior.session_key IS NOT DISTINCT FROM this.session_key
    AND prior.user_pseudo_id IS NOT DISTINCT FROM this.user_pseudo_id
    AND prior.place = this.place - 1
WHERE this.place > 1
GROUP BY 1, 2
