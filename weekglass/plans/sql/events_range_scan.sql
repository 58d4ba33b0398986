SELECT event_date, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
    coalesce(sum(len(event_params)), 0)::BIGINT AS param_entries, coalesce(sum(len(items)), 0)::BIGINT AS item_lines
FROM web_events
WHERE event_date BETWEEN '20201115' AND '20210110'
GROUP BY 1
