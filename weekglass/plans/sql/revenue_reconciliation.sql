WITH judged AS (
    SELECT *,
        coalesce(transaction_id, '') NOT IN ('', '(not set)', '<Other>', '(data deleted)')
        AND row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_ts, transaction_date, revenue) > 1
            AS is_repeat
    FROM fct_transactions
), by_orders AS (
    SELECT date_trunc('week', transaction_date)::DATE AS week_start, count(*) AS orders, sum(revenue) AS ordered,
        sum(revenue) FILTER (session_key IS NULL) AS sessionless,
        count(*) FILTER (is_repeat) AS repeats, sum(revenue) FILTER (is_repeat) AS repeated
    FROM judged
    GROUP BY 1
), by_sessions AS (
    SELECT date_trunc('week', session_date)::DATE AS week_start, sum(revenue) AS visited FROM stg_sessions GROUP BY 1
), by_products AS (
    SELECT date_trunc('week', date)::DATE AS week_start, sum(item_revenue) AS sold FROM mart_product_daily GROUP BY 1
)
SELECT week_start, coalesce(orders, 0) AS orders, round(coalesce(ordered, 0), 2) AS order_revenue,
    round(coalesce(visited, 0), 2) AS session_revenue, round(coalesce(sold, 0), 2) AS product_revenue,
    round(coalesce(sessionless, 0), 2) AS sessionless_revenue,
    coalesce(repeats, 0) AS repeat_orders, round(coalesce(repeated, 0), 2) AS repeat_revenue
FROM by_orders FULL JOIN by_sessions USING (week_start) FULL JOIN by_products USING (week_start)
