SELECT week_start, if(revenue_delta > 0, 'top_gainers', 'top_decliners') AS list_name,
    row_number() OVER (PARTITION BY week_start, revenue_delta > 0 ORDER BY abs(revenue_delta) DESC, item_name)::INTEGER
        AS position,
    item_name, item_revenue_cur, item_revenue_prev, revenue_delta, views_cur, units_cur
FROM compared_products
WHERE (item_revenue_cur >= 200 OR item_revenue_prev >= 200) AND revenue_delta != 0
QUALIFY position <= 5
