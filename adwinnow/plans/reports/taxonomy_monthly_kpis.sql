-- uses: build_ad_fact
WITH totals AS (
    SELECT date_trunc('month', date)::DATE AS month_start, campaign_type, campaign_format, product,
           iteration_x_netnew, count(DISTINCT ad_name) AS name_count,
           sum(spend) AS spend, sum(revenue) AS revenue, sum(purchases)::BIGINT AS purchases,
           sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
    FROM build_ad_fact
    GROUP BY ALL
)
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(purchases, 0) AS cpa, revenue / nullif(spend, 0) AS roas,
       purchases / nullif(clicks, 0) AS conversion_rate
FROM totals
