SELECT order_id, count(order_item_id) AS items FROM order_lines GROUP BY order_id
