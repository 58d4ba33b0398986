SELECT date_trunc('week', date)::DATE AS week_start, item_name, item_category, sum(views)::BIGINT AS views,
    sum(adds_to_cart)::BIGINT AS adds_to_cart, sum(purchase_lines)::BIGINT AS purchase_lines,
    sum(units)::BIGINT AS units, round(sum(item_revenue), 2) AS item_revenue
FROM mart_product_daily
GROUP BY 1, 2, 3
