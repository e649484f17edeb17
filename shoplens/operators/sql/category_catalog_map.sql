SELECT * FROM mapped_products
