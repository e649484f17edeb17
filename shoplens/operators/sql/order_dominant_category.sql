SELECT order_id, dominant_category, category_lines FROM dominant
