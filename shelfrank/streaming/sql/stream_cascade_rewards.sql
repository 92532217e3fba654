SELECT event_id, c.customer_id, hit.ranking AS click_position, seen.ranking, seen.product_code,
       (seen.product_code IS NOT DISTINCT FROM c.product_code)::INT AS reward,
       x[1] AS x1, x[2] AS x2, x[3] AS x3, x[4] AS x4, x[5] AS x5, x[6] AS x6
FROM clicks c
JOIN entries hit ON hit.customer_id = c.customer_id AND hit.product_code = c.product_code
JOIN contexts seen ON seen.customer_id = c.customer_id AND seen.ranking <= hit.ranking
