SELECT problem, missing_key, count(*) AS affected
FROM (
    SELECT 'product_without_model' AS problem, product_code AS missing_key
    FROM entries ANTI JOIN product_matrices USING (product_code)
    UNION ALL
    SELECT 'customer_without_features', customer_id
    FROM entries ANTI JOIN user_features USING (customer_id)
    UNION ALL
    SELECT 'user_without_list', customer_id
    FROM clicks ANTI JOIN user_product_rankings USING (customer_id)
)
WHERE missing_key IS NOT NULL
GROUP BY problem, missing_key
