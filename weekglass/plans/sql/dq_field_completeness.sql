WITH checked AS (
    SELECT 'sessions' AS table_name,
        unnest(['source', 'medium', 'campaign', 'country', 'device', 'landing_page', 'session_level_source']) AS field,
        unnest([source, medium, campaign, country, device, landing_page, nullif(source_scope, 'first_touch')]) AS text
    FROM stg_sessions
    UNION ALL
    SELECT 'products', unnest(['item_name', 'item_category']), unnest([item_name, item_category])
    FROM mart_product_daily
), trimmed AS (
    SELECT *, regexp_replace(coalesce(text, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare FROM checked
)
SELECT table_name, field, count(*) AS rows_checked,
    count(*) FILTER (bare IN ('', '<Other>', '(not set)', '(data deleted)')) AS unusable_rows,
    ((2000 * unusable_rows + rows_checked) // (2 * rows_checked)) / 10 AS unusable_pct
FROM trimmed
GROUP BY 1, 2
