-- uses: import_rows
WITH latest AS (
    SELECT DISTINCT ON (ad_id, date) *
    FROM import_rows
    WHERE ad_id <> '' AND date IS NOT NULL
    ORDER BY synced_at DESC, spend DESC, revenue DESC, purchases DESC, clicks DESC,
             impressions DESC, campaign_id DESC
), totals AS (
    SELECT campaign_id, date, count(*) AS ad_count,
           sum(spend) AS spend, sum(revenue) AS revenue, sum(purchases)::BIGINT AS purchases,
           sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
    FROM latest
    GROUP BY ALL
)
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(purchases, 0) AS cpa, revenue / nullif(spend, 0) AS roas,
       purchases / nullif(clicks, 0) AS conversion_rate
FROM totals
