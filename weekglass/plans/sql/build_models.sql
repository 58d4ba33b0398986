SELECT 'stg_sessions' AS table_name, count(*) AS row_count, round(coalesce(sum(revenue), 0), 2) AS revenue
FROM stg_sessions
UNION ALL SELECT 'fct_transactions', count(*), round(coalesce(sum(revenue), 0), 2) FROM fct_transactions
UNION ALL SELECT 'dim_users', count(*), round(coalesce(sum(revenue), 0), 2) FROM dim_users
UNION ALL SELECT 'mart_daily_metrics', count(*), round(coalesce(sum(revenue), 0), 2) FROM mart_daily_metrics
UNION ALL SELECT 'mart_product_daily', count(*), round(coalesce(sum(item_revenue), 0), 2) FROM mart_product_daily
UNION ALL SELECT 'dq_field_completeness', count(*), NULL FROM dq_field_completeness
UNION ALL SELECT 'mart_weekly_dimensions', count(*), round(coalesce(sum(revenue), 0), 2) FROM mart_weekly_dimensions
