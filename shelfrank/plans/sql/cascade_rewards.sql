SELECT customer_id, click_sequence, clicked_product, click_position, ranking, product_code, reward
FROM looks
