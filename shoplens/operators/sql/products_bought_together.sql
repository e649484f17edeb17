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
)
SELECT product_id, rank::INT AS rank, other_product_id, orders_together, orders_together / n AS confidence,
       orders_together * (SELECT count(DISTINCT order_id) FROM items) / (n * n_other) AS lift
FROM ranked WHERE rank <= 5
