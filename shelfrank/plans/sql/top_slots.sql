SELECT customer_id,
       row_number() OVER (
           PARTITION BY customer_id ORDER BY round(ucb_score, 9) DESC, product_code
       )::INT AS slot,
       product_code,
       ucb_score
FROM (SELECT DISTINCT customer_id, product_code, ucb_score FROM scores)
WHERE product_code IS NOT NULL
QUALIFY slot <= 3
