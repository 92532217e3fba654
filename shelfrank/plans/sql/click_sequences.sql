SELECT event_id, customer_id, product_code, click_sequence
FROM clicks
