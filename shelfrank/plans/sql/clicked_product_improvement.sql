SELECT product_code,
       count(*) AS customers,
       count(*) FILTER (gain > 0) AS improved,
       count(*) FILTER (gain < 0) AS worsened,
       avg(gain) AS avg_improvement
FROM (
    SELECT product_code, min(ranking) - min(new_ranking) AS gain
    FROM reranked SEMI JOIN clicks USING (customer_id, product_code)
    GROUP BY customer_id, product_code
)
GROUP BY product_code
