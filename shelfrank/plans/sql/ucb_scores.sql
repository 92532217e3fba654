SELECT customer_id, ranking, product_code, raw_score, uncertainty, ucb_score
FROM scores
