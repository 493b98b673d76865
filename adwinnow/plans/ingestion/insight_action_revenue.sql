-- uses: report_entries, insight_action_counts
WITH conversions AS (
    SELECT ingest_seq, unnest(['purchase', 'checkout', 'cart']) AS kind,
           unnest([purchases, initiated_checkout, add_to_cart]) AS n,
           unnest([['purchase', 'omni_purchase'],
                   ['omni_initiated_checkout', 'offsite_conversion.fb_pixel_initiate_checkout',
                    'initiations'],
                   ['omni_add_to_cart', 'add_to_cart']]) AS accepted
    FROM insight_action_counts
), found AS (
    SELECT ingest_seq, kind, n,
           arg_min(money, position) FILTER (field = 'action_values' AND money > 0) AS reported,
           arg_min(if(text IS NULL, 0, money), position)
               FILTER (field = 'cost_per_action_type') AS unit_cost
    FROM conversions JOIN report_entries USING (ingest_seq)
    WHERE list_contains(accepted, action_type)
    GROUP BY ALL
), valued AS (
    SELECT ingest_seq, kind, n * unit_cost::DECIMAL(38, 6) AS cost,
           if(abs(cost) % 0.02 = 0.005, trunc(cost, 2), round(cost, 2)) AS half_even,
           coalesce(reported, if(n > 0, try_cast(half_even AS DECIMAL(18, 6)), NULL)) AS amount
    FROM found
)
SELECT ingest_seq,
       coalesce(max(amount) FILTER (kind = 'purchase'), 0) AS purchases_conversion_value,
       coalesce(max(amount) FILTER (kind = 'checkout'), 0) AS initiated_checkout_value,
       coalesce(max(amount) FILTER (kind = 'cart'), 0) AS add_to_cart_value
FROM insights LEFT JOIN valued USING (ingest_seq)
GROUP BY ingest_seq
