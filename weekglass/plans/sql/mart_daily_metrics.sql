SELECT session_date AS date, source, medium, campaign, device, country,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT user_pseudo_id) FILTER (session_number = 1) AS new_users,
    count(*) AS sessions,
    sum(engaged)::BIGINT AS engaged_sessions,
    count(*) FILTER (viewed_item) AS sessions_with_product_view,
    count(*) FILTER (added_to_cart) AS sessions_with_add_to_cart,
    count(*) FILTER (began_checkout) AS sessions_with_checkout,
    count(*) FILTER (purchased) AS converting_sessions,
    sum(transactions)::BIGINT AS transactions,
    round(sum(revenue), 2) AS revenue
FROM stg_sessions
GROUP BY ALL
