SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY revenue_cur DESC, item_category)::INTEGER AS position,
    item_category, revenue_cur, revenue_prev
FROM (
    SELECT week_start, coalesce(item_category, '(not set)') AS item_category,
        round(sum(if(is_current, item_revenue, 0)), 2) AS revenue_cur,
        round(sum(if(is_current, 0, item_revenue)), 2) AS revenue_prev
    FROM reported_products
    GROUP BY 1, 2
)
QUALIFY position <= 8
