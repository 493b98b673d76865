-- uses: import_rows
WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain,
           unnest([date, date - dayofweek(date)::INT, date_trunc('month', date)::DATE])
               AS period_start
    FROM import_rows
    WHERE launched
), totals AS (
    SELECT grain, period_start, campaign_id,
           sum(spend) AS spend, sum(revenue) AS revenue, sum(purchases)::BIGINT AS purchases,
           sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
    FROM periods
    GROUP BY ALL
)
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(purchases, 0) AS cpa, revenue / nullif(spend, 0) AS roas,
       purchases / nullif(clicks, 0) AS conversion_rate
FROM totals
