-- uses: import_rows
WITH totals AS (
    SELECT depth, [account_id, campaign_id, adset_id, ad_id][:depth] AS path,
           sum(spend) AS spend, sum(revenue) AS revenue, sum(purchases)::BIGINT AS purchases,
           sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
    FROM (SELECT *, unnest([1, 2, 3, 4])::BIGINT AS depth FROM import_rows)
    GROUP BY ALL
    UNION ALL
    SELECT 0, [],
           sum(spend) AS spend, sum(revenue) AS revenue, sum(purchases)::BIGINT AS purchases,
           sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
    FROM import_rows
)
SELECT depth, path[1] AS account_id, path[2] AS campaign_id, path[3] AS adset_id, path[4] AS ad_id,
       spend, revenue, purchases, clicks, impressions,
       clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(purchases, 0) AS cpa, revenue / nullif(spend, 0) AS roas,
       purchases / nullif(clicks, 0) AS conversion_rate,
       if(depth > 0, spend, NULL)
           / nullif(sum(spend) OVER (PARTITION BY depth, path[:depth - 1]), 0) AS share_of_parent
FROM totals
