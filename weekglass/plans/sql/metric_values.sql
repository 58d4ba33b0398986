-- The thirteen metrics of every segment in a complete week, nulls included.
SELECT property_id, week_start, week_index, previous_week_start, dimension, dimension_value, sessions AS traffic,
    unnest([
        'revenue', 'transactions', 'sessions', 'users', 'conversion_rate', 'engagement_rate', 'aov',
        'revenue_per_session', 'view_to_cart_rate', 'cart_to_checkout_rate', 'checkout_to_purchase_rate',
        'new_users', 'new_user_share'
    ]) AS metric,
    unnest([
        revenue, transactions, sessions, users, conversion_rate, engagement_rate, aov,
        revenue_per_session, view_to_cart_rate, cart_to_checkout_rate, checkout_to_purchase_rate,
        new_users, new_user_share
    ]) AS value,
    unnest(range(13)) AS metric_order
FROM property_weeks
JOIN kpi_rates USING (property_id, week_start, dimension, dimension_value)
JOIN property_calendar USING (property_id, week_start)
