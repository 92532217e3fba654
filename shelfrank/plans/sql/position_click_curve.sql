SELECT ranking,
       count(*) AS examinations,
       count(*) FILTER (is_match) AS matches,
       100 * matches / examinations AS ctr,
       examinations / (SELECT count(*) FROM looks WHERE is_match) AS reach
FROM looks
GROUP BY ranking
