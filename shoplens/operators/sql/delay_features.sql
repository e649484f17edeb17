SELECT order_id,
       date_trunc('month', order_purchase_timestamp)::DATE AS month,
       (order_delivered_timestamp > order_estimated_delivery_date)::INT AS late,
       date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400e6 AS promised_lead_time_days,
       date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 3600e6 AS time_to_approve_hours,
       items, payment_value,
       (isodow(order_purchase_timestamp) - 1)::INT AS dow,
       hour(order_purchase_timestamp)::INT AS hour,
       dominant_category, customer_state
FROM fact
WHERE lower(regexp_replace(order_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'delivered'
      AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
      AND order_delivered_timestamp IS NOT NULL
