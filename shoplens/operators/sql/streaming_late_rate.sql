, lab AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
           (order_delivered_timestamp > order_estimated_delivery_date)::INT AS late
    FROM processed
    WHERE lower(regexp_replace(order_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'delivered'
      AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
      AND order_delivered_timestamp IS NOT NULL
)
SELECT month, count(*) AS orders, sum(late)::BIGINT AS late_orders, avg(late) AS late_rate FROM lab GROUP BY month
