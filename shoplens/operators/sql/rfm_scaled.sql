, snap AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS s FROM valid),
rfm AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS frequency_orders,
           sum(payment_value) AS monetary_value,
           (date_diff('microsecond', max(order_purchase_timestamp), any_value(snap.s)) // 86400000000)::INT AS recency_days
    FROM valid CROSS JOIN snap
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
b AS (SELECT quantile_cont(monetary_value, 0.01) AS lo, quantile_cont(monetary_value, 0.99) AS hi FROM rfm),
clipped AS (
    SELECT customer_id, recency_days, frequency_orders, least(greatest(monetary_value, lo), hi) AS monetary_value
    FROM rfm CROSS JOIN b
),
kept AS (SELECT * FROM clipped WHERE frequency_orders >= 1 AND monetary_value >= 0),
s AS (
    SELECT quantile_cont(recency_days::DOUBLE, [0.25, 0.5, 0.75]) AS r,
           quantile_cont(frequency_orders::DOUBLE, [0.25, 0.5, 0.75]) AS f,
           quantile_cont(monetary_value, [0.25, 0.5, 0.75]) AS m
    FROM kept
)
SELECT customer_id, recency_days, frequency_orders, monetary_value,
       (recency_days - r[2]) / CASE WHEN r[3] - r[1] = 0 THEN 1.0 ELSE r[3] - r[1] END AS recency_scaled,
       (frequency_orders - f[2]) / CASE WHEN f[3] - f[1] = 0 THEN 1.0 ELSE f[3] - f[1] END AS frequency_scaled,
       (monetary_value - m[2]) / CASE WHEN m[3] - m[1] = 0 THEN 1.0 ELSE m[3] - m[1] END AS monetary_scaled
FROM kept CROSS JOIN s
