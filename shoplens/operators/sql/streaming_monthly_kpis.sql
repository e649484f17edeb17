SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
       count(DISTINCT order_id) AS orders,
       sum(payment_value) AS gmv,
       avg(CASE WHEN order_status IN ('canceled', 'cancelled') THEN 1.0 ELSE 0.0 END) AS cancel_share
FROM valid GROUP BY 1
