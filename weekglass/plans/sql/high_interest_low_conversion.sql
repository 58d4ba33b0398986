SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY purchase_lines_cur / views_cur, item_name)::INTEGER AS position,
    item_name, views_cur, adds_to_cart_cur, purchase_lines_cur,
    purchase_lines_cur / views_cur * 100 AS view_to_purchase_pct,
    adds_to_cart_cur >= 50 AND purchase_lines_cur = 0 AS check_tracking
FROM (
    SELECT *, round(quantile_cont(views_cur, 0.9) OVER (PARTITION BY week_start), 6) AS threshold
    FROM compared_products
)
WHERE views_cur >= 200 AND views_cur >= threshold
QUALIFY position <= 5
