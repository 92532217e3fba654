SELECT product_code,
       count(*) AS examinations,
       sum(reward)::BIGINT AS rewards,
       max(received_ts) AS last_received_ts
FROM (SELECT DISTINCT * EXCLUDE (click_sequence) FROM looks)
WHERE product_code IS NOT NULL
GROUP BY product_code
