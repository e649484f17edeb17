, delivered AS (
    SELECT DISTINCT order_id, (order_delivered_timestamp > order_estimated_delivery_date)::INT AS late,
           date_diff('microsecond', order_purchase_timestamp, order_delivered_timestamp) / 86400e6 AS lead_days
    FROM processed
    WHERE lower(regexp_replace(order_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'delivered'
      AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
      AND order_delivered_timestamp IS NOT NULL
)
SELECT seller_id, count(*) AS orders, avg(late) AS late_rate,
       quantile_cont(lead_days, 0.5) FILTER (lead_days >= 0) AS p50_lead_time_days,
       quantile_cont(lead_days, 0.95) FILTER (lead_days >= 0) AS p95_lead_time_days
FROM (SELECT DISTINCT order_id, seller_id FROM order_lines WHERE seller_id IS NOT NULL) JOIN delivered USING (order_id)
GROUP BY seller_id
