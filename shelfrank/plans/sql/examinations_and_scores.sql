-- The steps that the other statements build on. DuckDB evaluates only those that one refers to.
WITH RECURSIVE

entries AS (
    SELECT customer_id,
           unnest(map_keys(product_rankings)) AS ranking,
           unnest(map_values(product_rankings)) AS product_code
    FROM user_product_rankings
),

active AS (
    SELECT DISTINCT user_id AS customer_id FROM add_to_cart_data WHERE user_id IS NOT NULL
),

clicks AS (
    SELECT event_id, user_id AS customer_id, item_id AS product_code, event_ts, received_ts,
           row_number() OVER (
               PARTITION BY user_id ORDER BY event_ts NULLS LAST, event_id
           )::INT AS click_sequence
    FROM add_to_cart_data
),

-- One row per examination on the stored lists.
looks AS (
    SELECT c.* EXCLUDE (product_code),
           c.product_code AS clicked_product,
           hit.ranking AS click_position,
           seen.ranking,
           seen.product_code,
           (seen.product_code IS NOT DISTINCT FROM c.product_code)::INT AS reward,
           seen.ranking = hit.ranking AS is_match
    FROM clicks c
    JOIN entries hit ON hit.customer_id = c.customer_id AND hit.product_code = c.product_code
    JOIN entries seen ON seen.customer_id = c.customer_id AND seen.ranking <= hit.ranking
),

contexts AS (
    SELECT e.*,
           list_transform(
               [norm_offline_transactions, norm_offline_atv,
                norm_online_transactions, norm_online_atv,
                norm_global_popularity, norm_co_occurrence],
               lambda feature: if(isfinite(feature), feature, 0)
           ) AS x,
           u.customer_id IS NOT NULL AS has_customer_row,
           p.product_code IS NOT NULL AS has_product_row
    FROM entries e
    LEFT JOIN user_features u ON u.customer_id = e.customer_id
    LEFT JOIN product_matrices p ON p.product_code = e.product_code
),

complete_models AS (
    SELECT product_code, a_i::DOUBLE[][] AS a, b_i::DOUBLE[] AS b
    FROM product_matrices
    WHERE [len(cells) FOR cells IN a_i] = [6, 6, 6, 6, 6, 6] AND list_count(flatten(a_i)) = 36
      AND len(b_i) = 6 AND list_count(b_i) = 6
),

-- Gauss-Jordan with row swaps turns [A | I | b] into [I | inverse | theta].
-- A singular A runs out of pivots and never gets to k = 7.
elimination (product_code, k, m) AS (
    SELECT product_code, 1,
           [a[i] || [(i = j)::DOUBLE FOR j IN range(1, 7)] || [b[i]] FOR i IN range(1, 7)]
    FROM complete_models
    UNION ALL
    SELECT product_code, k + 1,
           [[if(i = k, s[k][j] / s[k][k], s[i][j] - s[i][k] * s[k][j] / s[k][k])
             FOR j IN range(1, 14)] FOR i IN range(1, 7)]
    FROM (
        SELECT product_code, k,
               [m[CASE i WHEN k THEN best WHEN best THEN k ELSE i END] FOR i IN range(1, 7)] AS s
        FROM (
            SELECT *, list_grade_up([abs(m[i][k]) FOR i IN range(k, 7)])[-1] + k - 1 AS best
            FROM elimination
            WHERE k <= 6
        )
    )
    WHERE abs(s[k][k]) > 1e-10
),

-- An entry without a complete model has the starting one; with a singular one it scores 0.
score_parts AS (
    SELECT c.customer_id, c.ranking, c.product_code,
           coalesce(list_sum([x[i] * m[i][13] FOR i IN range(1, 7)]), 0) AS raw_score,
           sqrt(greatest(0, if(
               known.product_code IS NULL,
               list_dot_product(x, x),
               list_sum([x[i] * list_dot_product(m[i][7:12], x) FOR i IN range(1, 7)])
           ))) AS uncertainty
    FROM contexts c
    LEFT JOIN complete_models known ON known.product_code = c.product_code
    LEFT JOIN elimination solved ON solved.product_code = c.product_code AND solved.k = 7
),

scores AS (
    SELECT *, raw_score + uncertainty AS ucb_score FROM score_parts
),

reranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY customer_id
               ORDER BY round(ucb_score, 9) DESC, product_code NULLS LAST, ranking
           )::INT AS new_ranking
    FROM scores
)
