SELECT event_id, customer_id, product_code, coalesce(min(ranking), -1) AS click_position
FROM clicks LEFT JOIN entries USING (customer_id, product_code)
GROUP BY event_id, customer_id, product_code, click_sequence
