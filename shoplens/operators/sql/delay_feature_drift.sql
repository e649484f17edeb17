, stated AS (
    SELECT *, lower(regexp_replace(order_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS status FROM fact
    WHERE order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
chosen AS (
    SELECT *, true AS closed FROM stated WHERE status = 'delivered' AND order_delivered_timestamp IS NOT NULL
    UNION ALL
    SELECT DISTINCT ON (order_id) *, false FROM stated
    WHERE status IN ('created', 'approved', 'invoiced', 'processing', 'shipped') AND order_delivered_timestamp IS NULL
),
features AS (
    SELECT closed, dominant_category, customer_state,
           date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400e6 AS promised_lead_time_days,
           date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 3600e6 AS time_to_approve_hours,
           items::DOUBLE AS items, round(payment_value, 2) AS payment_value,
           (isodow(order_purchase_timestamp) - 1)::DOUBLE AS dow, hour(order_purchase_timestamp)::DOUBLE AS hour
    FROM chosen
),
numbers AS (
    SELECT closed, feature, v FROM features UNPIVOT INCLUDE NULLS (v FOR feature IN (
        promised_lead_time_days, time_to_approve_hours, items, payment_value, dow, hour))
),
texts AS (
    SELECT closed, feature, v FROM features UNPIVOT INCLUDE NULLS (v FOR feature IN (dominant_category, customer_state))
),
shares AS (
    SELECT feature, avg((v IS NULL)::INT) FILTER (closed) AS null_share_closed,
           avg((v IS NULL)::INT) FILTER (NOT closed) AS null_share_open,
           count(v) FILTER (closed) AS c, count(v) FILTER (NOT closed) AS o
    FROM (SELECT closed, feature, v::VARCHAR AS v FROM numbers UNION ALL FROM texts) GROUP BY feature
),
steps AS (
    SELECT feature, sum(count(*) FILTER (closed)) OVER w AS c, sum(count(*) FILTER (NOT closed)) OVER w AS o
    FROM numbers WHERE v IS NOT NULL GROUP BY feature, v WINDOW w AS (PARTITION BY feature ORDER BY v)
),
parts AS (
    SELECT feature, count(*) FILTER (closed) AS c, count(*) FILTER (NOT closed) AS o
    FROM texts WHERE v IS NOT NULL GROUP BY feature, v
),
distances AS (
    SELECT feature, max(abs(x.c / s.c - x.o / s.o)) AS distance FROM steps x JOIN shares s USING (feature) GROUP BY feature
    UNION ALL
    SELECT feature, sum(abs(x.c / s.c - x.o / s.o)) / 2 FROM parts x JOIN shares s USING (feature) GROUP BY feature
)
SELECT feature, distance, null_share_closed, null_share_open FROM shares LEFT JOIN distances USING (feature)
