SELECT customer_id, new_ranking AS ranking, product_code, true AS reranked
FROM reranked SEMI JOIN active USING (customer_id)
UNION ALL
SELECT customer_id, ranking, product_code, false
FROM entries ANTI JOIN active USING (customer_id)
