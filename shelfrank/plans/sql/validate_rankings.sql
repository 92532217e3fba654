SELECT count(DISTINCT customer_id) AS total_customers,
       avg(cardinality(product_rankings)) AS avg_products_per_customer
FROM user_product_rankings
