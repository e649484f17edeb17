, snap AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS s FROM valid)
SELECT customer_id,
       count(DISTINCT order_id) AS frequency_orders,
       sum(payment_value) AS monetary_value,
       (date_diff('microsecond', max(order_purchase_timestamp), any_value(snap.s)) // 86400000000)::INT AS recency_days,
       max(order_purchase_timestamp) AS last_purchase
FROM valid CROSS JOIN snap
WHERE customer_id IS NOT NULL
GROUP BY customer_id
