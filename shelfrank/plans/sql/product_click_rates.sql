WITH seen AS (
    SELECT product_code,
           count(*) AS examinations,
           count(*) FILTER (is_match) AS matches,
           100 * matches / examinations AS ctr,
           avg(click_position) FILTER (is_match) AS avg_click_position
    FROM looks
    GROUP BY product_code
),
missed AS (
    SELECT product_code, count(*) AS unmatched_events
    FROM clicks ANTI JOIN entries USING (customer_id, product_code)
    GROUP BY product_code
)
SELECT product_code,
       coalesce(examinations, 0) AS examinations,
       coalesce(matches, 0) AS matches,
       ctr,
       avg_click_position,
       coalesce(unmatched_events, 0) AS unmatched_events
FROM seen FULL JOIN missed USING (product_code)
WHERE product_code IS NOT NULL
