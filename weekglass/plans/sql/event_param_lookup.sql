SELECT event_day AS event_date, make_timestamp(event_timestamp) AS event_ts, event_name, user_pseudo_id,
    ga_session_id, ga_session_number, engagement_time_msec,
    param_source AS source, param_medium AS medium, param_campaign AS campaign, page_location,
    coalesce(engaged_slots.string_value, engaged_slots.int_value::VARCHAR) AS session_engaged
FROM event_details
