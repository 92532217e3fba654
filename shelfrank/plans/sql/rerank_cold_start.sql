SELECT customer_id, ranking AS old_ranking, product_code,
       row_number() OVER (
           PARTITION BY customer_id
           ORDER BY round(ucb_score, 9) DESC, product_code NULLS LAST, ranking
       )::INT AS new_ranking,
       ucb_score
FROM (SELECT *, sqrt(list_dot_product(x, x)) AS ucb_score FROM contexts)
