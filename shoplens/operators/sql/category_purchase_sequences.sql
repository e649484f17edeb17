, bought AS (
    SELECT DISTINCT customer_id, order_id, order_purchase_timestamp AS bought_at, dominant_category
    FROM valid WHERE customer_id IS NOT NULL AND dominant_category IS NOT NULL
),
steps AS (
    SELECT dominant_category AS antecedent, lead(dominant_category) OVER w AS consequent,
           date_diff('microsecond', bought_at, lead(bought_at) OVER w) / 86400e6 AS days
    FROM bought WINDOW w AS (PARTITION BY customer_id ORDER BY bought_at, order_id)
),
counts AS (
    SELECT antecedent, consequent, count(*) AS transitions, avg(days) AS mean_days_between
    FROM steps WHERE consequent IS NOT NULL GROUP BY ALL
)
SELECT antecedent, consequent, transitions, transitions / sum(transitions) OVER (PARTITION BY antecedent) AS confidence,
       transitions / sum(transitions) OVER (PARTITION BY antecedent)
           / (sum(transitions) OVER (PARTITION BY consequent) / sum(transitions) OVER ()) AS lift,
       mean_days_between
FROM counts
