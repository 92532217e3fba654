WITH new_looks AS (
    SELECT hit.new_ranking AS click_position,
           seen.product_code = c.product_code AS rewarded,
           seen.new_ranking = hit.new_ranking AS is_match
    FROM clicks c
    JOIN reranked hit ON hit.customer_id = c.customer_id AND hit.product_code = c.product_code
    JOIN reranked seen ON seen.customer_id = c.customer_id AND seen.new_ranking <= hit.new_ranking
),
gains AS (
    SELECT product_code, min(ranking) - min(new_ranking) AS gain
    FROM reranked SEMI JOIN clicks USING (customer_id, product_code)
    GROUP BY customer_id, product_code
)
SELECT count(*) AS interactions,
       count(*) FILTER (rewarded) AS positive_rewards,
       100 * avg(is_match::INT) AS ctr,
       avg(click_position) FILTER (is_match) AS avg_click_position,
       (SELECT avg(gain) FROM gains) AS avg_improvement,
       (SELECT count(DISTINCT product_code) FROM gains WHERE gain > 0) AS improved_products
FROM new_looks
