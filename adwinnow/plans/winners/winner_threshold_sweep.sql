-- uses: running_totals
WITH grid AS (
    SELECT min_spend, unnest([120, 160, 200, 250])::BIGINT AS min_roas_percent
    FROM (SELECT unnest([500, 1000, 2500, 5000])::BIGINT AS min_spend)
), wins AS (
    SELECT DISTINCT ON (min_spend, min_roas_percent, ad_name)
           min_spend, min_roas_percent, ad_name, date AS won_on, lifetime_spend AS cost
    FROM grid JOIN running_totals
        ON lifetime_spend >= min_spend
            AND 100 * lifetime_revenue >= min_roas_percent * lifetime_spend
    WHERE ad_name IS NOT NULL
    ORDER BY date NULLS FIRST
), careers AS (
    SELECT min_spend, min_roas_percent, ad_name, cost,
           sum(spend) FILTER (date > coalesce(won_on, '-infinity')) AS spent,
           sum(revenue) FILTER (date > coalesce(won_on, '-infinity')) AS earned
    FROM wins JOIN running_totals USING (ad_name)
    GROUP BY ALL
)
SELECT min_spend, min_roas_percent, count(ad_name) AS winners,
       coalesce(sum(cost), 0) AS spend_to_win,
       coalesce(sum(spent), 0) AS later_spend, coalesce(sum(earned), 0) AS later_revenue,
       later_revenue / nullif(later_spend, 0) AS later_roas
FROM grid LEFT JOIN careers USING (min_spend, min_roas_percent)
GROUP BY min_spend, min_roas_percent
