SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
    item.item_id AS item_id, item.item_name AS item_name, item.item_category AS item_category,
    count(*) FILTER (event_name = 'view_item') AS views,
    count(*) FILTER (event_name = 'add_to_cart') AS adds_to_cart,
    count(*) FILTER (event_name = 'purchase') AS purchase_lines,
    coalesce(sum(item.quantity) FILTER (event_name = 'purchase'), 0)::BIGINT AS units,
    round(
        coalesce(sum(coalesce(item.item_revenue, item.price * item.quantity)) FILTER (event_name = 'purchase'), 0), 2
    ) AS item_revenue
FROM (SELECT event_date, event_name, unnest(items) AS item FROM web_events)
WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')
GROUP BY 1, 2, 3, 4
