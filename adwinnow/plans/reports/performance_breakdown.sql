-- uses: import_rows, campaign_taxonomy, ad_name_fields
WITH totals AS (
    SELECT date - dayofweek(date)::INT AS period_start, account_id, campaign_type, angle,
           sum(spend) AS spend, sum(revenue) AS revenue, sum(purchases)::BIGINT AS purchases,
           sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
    FROM import_rows AS r
    JOIN campaign_taxonomy AS c ON c.campaign IS NOT DISTINCT FROM r.campaign
    JOIN ad_name_fields AS f ON f.ad_name IS NOT DISTINCT FROM r.ad_name
    WHERE launched
    GROUP BY ALL
)
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(purchases, 0) AS cpa, revenue / nullif(spend, 0) AS roas,
       purchases / nullif(clicks, 0) AS conversion_rate
FROM totals
