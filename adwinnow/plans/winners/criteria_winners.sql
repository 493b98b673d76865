-- uses: import_rows
WITH totals AS (
    SELECT ad_name,
           sum(spend) AS spend, sum(revenue) AS revenue, sum(purchases)::BIGINT AS purchases,
           sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
    FROM import_rows
    WHERE launched AND ad_name IS NOT NULL
    GROUP BY ad_name
)
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(purchases, 0) AS cpa, revenue / nullif(spend, 0) AS roas,
       purchases / nullif(clicks, 0) AS conversion_rate
FROM totals
WHERE spend >= 1000 AND purchases >= 50 AND revenue >= 2 * spend AND spend <= 25 * purchases
  AND 50 * clicks / nullif(impressions, 0) >= 1
