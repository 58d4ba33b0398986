SELECT property_id, week_start, dimension, dimension_value,
    converting_sessions / nullif(sessions, 0) * 100 AS conversion_rate,
    engaged_sessions / nullif(sessions, 0) * 100 AS engagement_rate,
    sessions_with_add_to_cart / nullif(sessions_with_product_view, 0) * 100 AS view_to_cart_rate,
    sessions_with_checkout / nullif(sessions_with_add_to_cart, 0) * 100 AS cart_to_checkout_rate,
    converting_sessions / nullif(sessions_with_checkout, 0) * 100 AS checkout_to_purchase_rate,
    revenue / nullif(transactions, 0) AS aov,
    revenue / nullif(sessions, 0) AS revenue_per_session,
    new_users / nullif(users, 0) * 100 AS new_user_share
FROM property_weeks
