WITH held AS (
    SELECT product_code, count(*) OVER (PARTITION BY transaction_id) - 1 AS companions
    FROM (SELECT DISTINCT transaction_id, product_code FROM purchase_lines)
    WHERE product_code IS NOT NULL
),
measures AS (
    SELECT product_code, count(*) AS norm_global_popularity, sum(companions) AS norm_co_occurrence
    FROM held
    GROUP BY product_code
)
SELECT product_code,
       coalesce(
           (COLUMNS('norm_.*') - min(COLUMNS('norm_.*')) OVER ())
           / nullif(max(COLUMNS('norm_.*')) OVER () - min(COLUMNS('norm_.*')) OVER (), 0),
           0
       ) AS "\0"
FROM measures
