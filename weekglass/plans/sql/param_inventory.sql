SELECT entry.key AS param_key, count(*) AS occurrences, count(entry.value.string_value) AS as_string,
    count(entry.value.int_value) AS as_int, count(entry.value.double_value) AS as_double,
    CASE WHEN as_string >= as_int AND as_string >= as_double THEN 'string'
        WHEN as_int >= as_double THEN 'int' ELSE 'double' END AS stored_in,
    array_to_string(list_sort(list(DISTINCT event_name))[:6], ', ') AS seen_on
FROM (SELECT event_name, unnest(event_params) AS entry FROM web_events)
GROUP BY 1
