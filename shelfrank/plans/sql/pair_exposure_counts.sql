SELECT customer_id, product_code, count(*) AS examinations, sum(reward)::BIGINT AS rewards
FROM looks
WHERE product_code IS NOT NULL
GROUP BY customer_id, product_code
