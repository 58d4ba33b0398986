-- Every session once for each of the five segments that it belongs to.
SELECT *,
    date_trunc('week', session_date)::DATE AS week_start,
    unnest(['total', 'channel', 'device', 'country', 'campaign']) AS dimension,
    unnest([
        'All traffic',
        coalesce(source, '(none)') || ' / ' || coalesce(medium, '(none)'),
        coalesce(device, '(not set)'),
        coalesce(country, '(not set)'),
        coalesce(campaign, '(not set)')
    ]) AS dimension_value
FROM stg_sessions
