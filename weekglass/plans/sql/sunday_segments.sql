-- Every customer's standing and segment on each Sunday that the export spans.
WITH sundays AS (
    SELECT unnest(generate_series(date_trunc('week', min(day)), max(day), INTERVAL 7 DAY))::DATE + 6 AS as_of
    FROM daily_purchases
), standings AS (
    SELECT user_pseudo_id, as_of, (as_of - max(transaction_date))::INTEGER AS recency_days, count(*) AS frequency,
        round(sum(revenue), 2) AS monetary
    FROM fct_transactions JOIN sundays ON transaction_date <= as_of
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY 1, 2
), thresholds AS (
    SELECT as_of, round(quantile_cont(monetary, 0.75), 6) AS threshold FROM standings GROUP BY 1
)
SELECT *, as_of - 6 AS week_start,
    CASE
        WHEN frequency >= 2 AND recency_days <= 30 AND monetary >= threshold THEN 'champions'
        WHEN frequency >= 2 AND recency_days <= 60 THEN 'loyal'
        WHEN monetary >= threshold AND recency_days > 45 THEN 'at_risk_high_value'
        WHEN frequency = 1 AND recency_days <= 30 THEN if(monetary >= threshold, 'new_high_value', 'new')
        WHEN recency_days > 60 THEN 'dormant'
        ELSE 'one_time_lapsing'
    END AS segment
FROM standings JOIN thresholds USING (as_of)
