SELECT id AS product_id, product_type, title AS product_title FROM products GROUP BY ALL
