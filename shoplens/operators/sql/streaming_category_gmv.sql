SELECT dominant_category, sum(payment_value) AS gmv, count(DISTINCT order_id) AS orders
FROM valid WHERE dominant_category IS NOT NULL GROUP BY 1
