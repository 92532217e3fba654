SELECT customer_id,
       row_number() OVER (
           PARTITION BY customer_id ORDER BY units DESC, product_code
       )::INT AS ranking,
       product_code,
       units
FROM (
    SELECT customer_id, product_code, sum(coalesce(quantity, 0))::BIGINT AS units
    FROM (SELECT DISTINCT * FROM purchase_lines)
    WHERE customer_id IS NOT NULL AND product_code IS NOT NULL
    GROUP BY customer_id, product_code
)
