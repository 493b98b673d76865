-- uses: ad_chains
SELECT d.ad_id,
       CASE WHEN c.ad_id IS NULL THEN 'ad' WHEN NOT has_adset THEN 'adset' ELSE 'campaign' END
           AS broken_at,
       CASE WHEN c.ad_id IS NULL THEN d.ad_id WHEN NOT has_adset THEN c.adset_id
            ELSE c.campaign_id END AS missing_id,
       count(*) AS row_count, sum(spend) AS spend, min(date) AS first_date, max(date) AS last_date
FROM ad_daily AS d LEFT JOIN ad_chains AS c ON c.ad_id = d.ad_id
WHERE d.ad_id <> '' AND has_campaign IS NOT TRUE
GROUP BY ALL
