-- Every event with the first entry of each parameter that the models use.
SELECT *,
    strptime(event_date, '%Y%m%d')::DATE AS event_day,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS ga_session_number,
    list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
    list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS param_source,
    list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS param_medium,
    list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS param_campaign,
    list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
    list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value AS engaged_slots
FROM web_events
