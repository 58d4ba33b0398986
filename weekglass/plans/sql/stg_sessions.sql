SELECT user_pseudo_id || '-' || ga_session_id AS session_key,
    user_pseudo_id,
    min(event_day) AS session_date,
    make_timestamp(min(event_timestamp)) AS session_start_ts,
    min(ga_session_number) AS session_number,
    coalesce(
        first(param_source ORDER BY event_timestamp, param_source) FILTER (param_source IS NOT NULL),
        first(touch.source ORDER BY event_timestamp, touch.source) FILTER (touch.source IS NOT NULL)
    ) AS source,
    coalesce(
        first(param_medium ORDER BY event_timestamp, param_medium) FILTER (param_medium IS NOT NULL),
        first(touch.medium ORDER BY event_timestamp, touch.medium) FILTER (touch.medium IS NOT NULL)
    ) AS medium,
    coalesce(
        first(param_campaign ORDER BY event_timestamp, param_campaign) FILTER (param_campaign IS NOT NULL),
        first(touch.name ORDER BY event_timestamp, touch.name) FILTER (touch.name IS NOT NULL)
    ) AS campaign,
    if(count(param_source) > 0, 'session', 'first_touch') AS source_scope,
    first(device.category ORDER BY event_timestamp, device.category) FILTER (device.category IS NOT NULL) AS device,
    first(geo.country ORDER BY event_timestamp, geo.country) FILTER (geo.country IS NOT NULL) AS country,
    first(page_location ORDER BY event_timestamp, page_location)
        FILTER (page_location IS NOT NULL AND event_name = 'page_view') AS landing_page,
    count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS pageviews,
    bool_or(event_name = 'view_item') AS viewed_item,
    bool_or(event_name = 'add_to_cart') AS added_to_cart,
    bool_or(event_name = 'begin_checkout') AS began_checkout,
    bool_or(event_name = 'purchase') AS purchased,
    count(*) FILTER (event_name = 'purchase') AS transactions,
    coalesce(sum(ecommerce.purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue,
    max(if(coalesce(engaged_slots.string_value, engaged_slots.int_value::VARCHAR) = '1', 1, 0)) AS engaged,
    coalesce(sum(engagement_time_msec), 0) / 1000 AS engagement_seconds
FROM (SELECT *, traffic_source AS touch FROM event_details WHERE ga_session_id IS NOT NULL)
GROUP BY 1, 2
