SELECT week_start, item_name,
    round(sum(if(is_current, item_revenue, 0)), 2) AS item_revenue_cur,
    round(sum(if(is_current, 0, item_revenue)), 2) AS item_revenue_prev,
    round(item_revenue_cur - item_revenue_prev, 2) AS revenue_delta,
    sum(if(is_current, views, 0))::BIGINT AS views_cur,
    sum(if(is_current, adds_to_cart, 0))::BIGINT AS adds_to_cart_cur,
    sum(if(is_current, purchase_lines, 0))::BIGINT AS purchase_lines_cur,
    sum(if(is_current, units, 0))::BIGINT AS units_cur
FROM reported_products
GROUP BY 1, 2
