SELECT received_ts::DATE AS received_date,
       count(*) AS cart_events,
       count(*) FILTER (NOT keyed) AS no_key,
       count(*) FILTER (keyed AND NOT has_list) AS no_list,
       count(*) FILTER (keyed AND has_list AND NOT listed) AS not_listed,
       count(*) FILTER (listed) AS matched_events,
       avg(listed::INT) AS match_rate
FROM (
    SELECT received_ts,
           user_id IS NOT NULL AND item_id IS NOT NULL AS keyed,
           EXISTS (FROM entries WHERE customer_id = user_id) AS has_list,
           EXISTS (FROM entries WHERE customer_id = user_id AND product_code = item_id) AS listed
    FROM add_to_cart_data
)
GROUP BY received_date
