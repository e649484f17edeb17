, items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
),
ranked AS (
    SELECT p.*, s.n, o.n AS n_other, row_number() OVER (
        PARTITION BY p.product_id ORDER BY orders_together DESC, o.n, other_product_id) AS rank
    FROM pairs p JOIN sold s ON s.product_id = p.product_id JOIN sold o ON o.product_id = p.other_product_id
),
rules AS (SELECT product_id, other_product_id, orders_together / n AS confidence FROM ranked WHERE rank <= 5),
owned AS (
    SELECT DISTINCT customer_id, product_id FROM shop_orders JOIN items USING (order_id) WHERE customer_id IS NOT NULL
),
candidates AS (
    SELECT customer_id, other_product_id AS product_id, confidence AS score, r.product_id AS because_product_id
    FROM owned o JOIN rules r ON r.product_id = o.product_id
    WHERE NOT EXISTS (FROM owned x WHERE x.customer_id = o.customer_id AND x.product_id = r.other_product_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id, other_product_id ORDER BY confidence DESC, r.product_id) = 1
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INT AS rank,
       product_id, score, because_product_id
FROM candidates QUALIFY rank <= 5
