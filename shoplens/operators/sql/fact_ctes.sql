-- Order fact from the raw tables, in DuckDB SQL.  Shared by the reference
-- queries of this folder: each query body continues this WITH list.
WITH
processed AS (
    SELECT
        order_id,
        customer_id,
        order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
             THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
        CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
             THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS order_approved_at,
        CASE WHEN lower(order_status) = 'canceled' THEN NULL
             WHEN regexp_full_match(order_delivered_timestamp, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
             THEN TRY_CAST(replace(order_delivered_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_delivered_timestamp,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
             THEN TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS order_estimated_delivery_date
    FROM shop_orders
),
product_keys AS (
    SELECT *, lower(regexp_replace(product_category_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k
    FROM catalog_products
),
mapped_products AS (
    SELECT
        product_id, product_category_name,
        CASE WHEN k IS NULL OR k = '' THEN 'Otros'
             ELSE ['Medicamentos con receta', 'OTC & cuidado personal', 'Suplementos', 'Higiene y bienestar',
                   'Pediatría', 'Primeros auxilios y cuidado', 'Dispositivos médicos hogar',
                   'Accesorios sanitarios', 'Monitorización y diagnóstico', 'Salud digital (servicios)'][
                  1 + (6 * (('0x' || substr(md5(k), 1, 8))::BIGINT + ('0x' || substr(md5(k), 9, 8))::BIGINT
                            + ('0x' || substr(md5(k), 17, 8))::BIGINT) + ('0x' || substr(md5(k), 25, 8))::BIGINT) % 10]
        END AS mapped_category,
        product_weight_g, product_length_cm, product_height_cm, product_width_cm
    FROM product_keys
),
lines_cat AS (
    SELECT l.order_id, l.order_item_id, m.mapped_category
    FROM order_lines l LEFT JOIN mapped_products m ON l.product_id = m.product_id
),
line_counts AS (
    SELECT order_id, count(order_item_id) AS items FROM lines_cat GROUP BY order_id
),
label_counts AS (
    SELECT order_id, mapped_category, count(*) AS n
    FROM lines_cat WHERE mapped_category IS NOT NULL GROUP BY order_id, mapped_category
),
dominant AS (
    SELECT order_id, mapped_category AS dominant_category, n AS category_lines
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY n DESC, mapped_category) AS rn FROM label_counts)
    WHERE rn = 1
),
payment_totals AS (
    SELECT order_id, count(*) AS n_payments,
           coalesce(sum(CASE WHEN regexp_full_match(payment_value, '[+-]?(\d+(\.\d*)?|\.\d+)')
                             THEN TRY_CAST(payment_value AS DOUBLE) END), 0.0) AS payment_value
    FROM order_payments GROUP BY order_id
),
fact AS (
    SELECT
        o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
        o.order_delivered_timestamp, o.order_estimated_delivery_date,
        lc.items, p.payment_value, d.dominant_category,
        c.customer_city, c.customer_state, c.customer_zip_code_prefix,
        date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_timestamp) / 86400e6 AS delivery_lead_time_days,
        date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_timestamp) / 86400e6 AS delay_vs_estimated_days,
        coalesce(date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_timestamp) <= 0, false) AS on_time
    FROM processed o
    LEFT JOIN line_counts lc ON o.order_id = lc.order_id
    LEFT JOIN payment_totals p ON o.order_id = p.order_id
    LEFT JOIN dominant d ON o.order_id = d.order_id
    LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
),
valid AS (
    SELECT * REPLACE (lower(regexp_replace(order_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS order_status)
    FROM fact
    WHERE order_purchase_timestamp IS NOT NULL AND payment_value IS NOT NULL
)
