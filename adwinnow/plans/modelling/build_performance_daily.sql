-- uses: upsert_restated_ad_days, ad_chains
SELECT ad_id, date, ad_name, adset_id, adset_name, campaign_id, campaign_name, account_id,
       spend, revenue, purchases, clicks, impressions,
       clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(purchases, 0) AS cpa, revenue / nullif(spend, 0) AS roas,
       purchases / nullif(clicks, 0) AS conversion_rate
FROM upsert_restated_ad_days LEFT JOIN ad_chains USING (ad_id)
