-- uses: import_rows, ad_name_fields
WITH aged AS (
    SELECT r.*, angle, (date - min(date) OVER (PARTITION BY ad_id)) // 7 AS age_week
    FROM import_rows AS r JOIN ad_name_fields AS f ON f.ad_name IS NOT DISTINCT FROM r.ad_name
    WHERE ad_id <> '' AND date IS NOT NULL
), curve AS (
    SELECT angle, age_week, count(DISTINCT ad_id) AS ad_count, sum(spend) AS spend,
           sum(revenue) AS revenue, sum(clicks)::BIGINT AS clicks,
           sum(impressions)::BIGINT AS impressions,
           sum(clicks) / nullif(sum(impressions), 0) AS ctr,
           sum(revenue) / nullif(sum(spend), 0) AS roas
    FROM aged
    GROUP BY ALL
)
SELECT curve.*, curve.ctr / nullif(fresh.ctr, 0) AS ctr_index
FROM curve
LEFT JOIN (FROM curve WHERE age_week = 0) AS fresh ON fresh.angle IS NOT DISTINCT FROM curve.angle
