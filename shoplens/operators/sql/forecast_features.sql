, counts AS (
    SELECT dominant_category, date_trunc('month', order_purchase_timestamp)::DATE AS month, count(DISTINCT order_id) AS y
    FROM fact WHERE order_purchase_timestamp IS NOT NULL AND dominant_category IS NOT NULL
    GROUP BY 1, 2
),
top AS (
    SELECT dominant_category FROM (
        SELECT dominant_category, row_number() OVER (ORDER BY sum(y) DESC, dominant_category) AS rn
        FROM counts GROUP BY dominant_category
    ) WHERE rn <= 6
),
kept AS (SELECT * FROM counts WHERE dominant_category IN (SELECT dominant_category FROM top)),
span AS (SELECT min(month) AS lo, max(month) AS hi FROM kept),
cal AS (
    SELECT t.dominant_category, unnest(generate_series(span.lo, span.hi, INTERVAL 1 MONTH))::DATE AS month
    FROM top t CROSS JOIN span
)
, series AS (
SELECT c.dominant_category, c.month, coalesce(k.y, 0)::DOUBLE AS y
FROM cal c LEFT JOIN kept k ON k.dominant_category = c.dominant_category AND k.month = c.month
)
SELECT dominant_category, month, y,
       lag(y, 1) OVER w AS lag1, lag(y, 2) OVER w AS lag2, lag(y, 3) OVER w AS lag3,
       avg(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll3,
       month(month)::INT AS month_num
FROM series
WINDOW w AS (PARTITION BY dominant_category ORDER BY month)
