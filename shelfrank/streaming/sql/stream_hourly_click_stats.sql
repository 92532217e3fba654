SELECT date_trunc('hour', event_ts) AS hour_start,
       count(*) FILTER (is_match IS NULL) AS cart_events,
       count(*) FILTER (is_match) AS matches,
       count(is_match) AS examinations,
       100 * matches / nullif(examinations, 0) AS ctr,
       avg(click_position) FILTER (is_match) AS avg_click_position
FROM (FROM clicks UNION ALL BY NAME FROM looks)
WHERE event_ts BETWEEN received_ts - INTERVAL 1 HOUR AND received_ts + INTERVAL 1 HOUR
GROUP BY hour_start
