WITH lines AS (
    SELECT DISTINCT *, lower(trim(sales_channel, ' ')) AS channel
    FROM purchase_lines
    WHERE customer_id IS NOT NULL AND channel IN ('offline', 'online')
),
measures AS (
    SELECT customer_id,
           count(DISTINCT transaction_id) FILTER (channel = 'offline') AS norm_offline_transactions,
           coalesce(sum(amount) FILTER (channel = 'offline') / norm_offline_transactions, 0)
               AS norm_offline_atv,
           count(DISTINCT transaction_id) FILTER (channel = 'online') AS norm_online_transactions,
           coalesce(sum(amount) FILTER (channel = 'online') / norm_online_transactions, 0)
               AS norm_online_atv
    FROM lines
    GROUP BY customer_id
)
SELECT customer_id,
       coalesce(
           (COLUMNS('norm_.*') - min(COLUMNS('norm_.*')) OVER ())
           / nullif(max(COLUMNS('norm_.*')) OVER () - min(COLUMNS('norm_.*')) OVER (), 0),
           0
       ) AS "\0"
FROM measures
