WITH RECURSIVE counts AS (
    SELECT event_name, event_day AS day, count(*) AS events FROM event_details GROUP BY 1, 2
), walk AS (
    SELECT event_name, min(day) - 1 AS day, 0::BIGINT AS events, NULL::DOUBLE AS usual_events, []::BIGINT[] AS healthy
    FROM counts
    GROUP BY 1
    UNION ALL
    SELECT walk.event_name, walk.day + 1, coalesce(counts.events, 0) AS seen,
        if(len(healthy) >= 3, list_median(healthy), NULL) AS usual,
        if(5 * seen < usual, healthy, list_prepend(seen, healthy)[:14])
    FROM walk LEFT JOIN counts ON counts.event_name = walk.event_name AND counts.day = walk.day + 1
    WHERE walk.day < (SELECT max(day) FROM counts)
)
SELECT * EXCLUDE (healthy) FROM walk WHERE 5 * events < usual_events
