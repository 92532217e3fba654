WITH winners AS (
    SELECT * FROM ranking_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY issued_ts DESC, update_id DESC) = 1
)
SELECT customer_id,
       unnest(map_keys(new_product_rankings)) AS ranking,
       unnest(map_values(new_product_rankings)) AS product_code,
       update_id
FROM winners
UNION ALL
SELECT customer_id, ranking, product_code, NULL
FROM entries ANTI JOIN winners USING (customer_id)
