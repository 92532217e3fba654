SELECT customer_id, ranking, product_code,
       x[1] AS x1, x[2] AS x2, x[3] AS x3, x[4] AS x4, x[5] AS x5, x[6] AS x6,
       has_customer_row, has_product_row
FROM contexts JOIN active USING (customer_id)
