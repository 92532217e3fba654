SELECT reward, count(*) AS updates
FROM looks
GROUP BY reward
