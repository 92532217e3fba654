WITH versions AS (
    SELECT * FROM ranking_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, issued_ts ORDER BY update_id DESC) = 1
),
shown AS (
    SELECT event_id, item_id, update_id,
           if(update_id IS NULL, product_rankings, new_product_rankings) AS in_force
    FROM (SELECT DISTINCT *, coalesce(event_ts, received_ts) AS moment FROM add_to_cart_data) e
    ASOF LEFT JOIN versions v ON v.customer_id = e.user_id AND e.moment >= v.issued_ts
    LEFT JOIN user_product_rankings s ON s.customer_id = e.user_id
)
SELECT event_id, update_id,
       coalesce(
           list_min([entry.key FOR entry IN map_entries(in_force) IF entry.value = item_id]), -1
       ) AS click_position
FROM shown
