WITH dated AS (
    SELECT *, date_trunc('week', transaction_date)::DATE AS week_start,
        user_pseudo_id IS NOT NULL AND min(transaction_date) OVER (PARTITION BY user_pseudo_id) >= week_start AS is_new
    FROM fct_transactions
), summed AS (
    SELECT week_start, count(DISTINCT user_pseudo_id) AS purchasers, count(*) AS orders,
        round(sum(revenue), 2) AS revenue,
        count(DISTINCT user_pseudo_id) FILTER (is_new) AS new_purchasers,
        count(DISTINCT user_pseudo_id) FILTER (NOT is_new) AS returning_purchasers,
        round(sum(if(is_new, revenue, 0)), 2) AS revenue_from_new,
        round(sum(if(is_new, 0, revenue)), 2) AS revenue_from_returning
    FROM dated
    GROUP BY 1
)
SELECT *, revenue_from_returning / nullif(revenue, 0) * 100 AS returning_revenue_share_pct FROM summed
