, one_line AS (
    SELECT DISTINCT ON (order_id, order_item_id) order_id,
           CASE WHEN NOT isnan(price) THEN price END AS price,
           CASE WHEN NOT isnan(shipping_charges) THEN shipping_charges END AS freight
    FROM order_lines
),
one_payment AS (
    SELECT DISTINCT ON (order_id, payment_sequential) order_id,
           CASE WHEN regexp_full_match(payment_value, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(payment_value AS DOUBLE) END AS amount
    FROM order_payments
),
costs AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight, 0)) AS due, bool_or(price IS NULL OR freight IS NULL) AS bad
    FROM one_line GROUP BY order_id
),
receipts AS (
    SELECT order_id, coalesce(sum(amount), 0) AS paid, bool_or(amount IS NULL) AS bad FROM one_payment GROUP BY order_id
)
SELECT * FROM (
    SELECT order_id, due, paid,
           CASE WHEN due IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'no_payment'
                WHEN c.bad OR r.bad THEN 'unreadable' WHEN abs(paid - due) > 0.005 THEN 'mismatch' END AS issue
    FROM costs c FULL JOIN receipts r USING (order_id)
) WHERE issue IS NOT NULL
