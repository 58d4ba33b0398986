SELECT event_day AS transaction_date, make_timestamp(event_timestamp) AS transaction_ts, user_pseudo_id,
    user_pseudo_id || '-' || ga_session_id AS session_key, ecommerce.transaction_id AS transaction_id,
    coalesce(ecommerce.purchase_revenue, 0) AS revenue, ecommerce.total_item_quantity AS items,
    device.category AS device, geo.country AS country
FROM event_details
WHERE event_name = 'purchase'
