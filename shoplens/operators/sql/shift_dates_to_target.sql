, d AS (
    SELECT coalesce(date_diff('microsecond', max(order_delivered_timestamp), TIMESTAMP '2026-02-01 00:00:00'), 0) AS delta
    FROM processed
)
SELECT order_id,
       order_purchase_timestamp + to_microseconds(delta) AS order_purchase_timestamp,
       order_approved_at + to_microseconds(delta) AS order_approved_at,
       order_delivered_timestamp + to_microseconds(delta) AS order_delivered_timestamp,
       order_estimated_delivery_date + to_microseconds(delta) AS order_estimated_delivery_date
FROM processed CROSS JOIN d
