, lab AS (
    SELECT order_id, order_purchase_timestamp AS ts FROM fact
    WHERE lower(regexp_replace(order_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'delivered'
      AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
      AND order_delivered_timestamp IS NOT NULL
),
pos AS (
    SELECT order_id, row_number() OVER (ORDER BY ts, order_id) - 1 AS position, count(*) OVER () AS n FROM lab
),
sized AS (SELECT *, n // 4 AS t FROM pos)
SELECT position, order_id,
       (CASE WHEN t = 0 OR position < n - 3 * t THEN -1 ELSE (position - (n - 3 * t)) // t + 1 END)::INT AS fold
FROM sized
