-- Each ad's latest state, with that of its ad set and campaign where they are known.
SELECT a.ad_id, a.ad_name, a.adset_id, s.adset_name, s.campaign_id, c.campaign AS campaign_name,
       c.account_id, s.adset_id IS NOT NULL AS has_adset, c.campaign_id IS NOT NULL AS has_campaign
FROM (SELECT DISTINCT ON (ad_id) * FROM ads ORDER BY synced_at DESC) AS a
LEFT JOIN (SELECT DISTINCT ON (adset_id) * FROM adsets ORDER BY synced_at DESC) AS s
    ON s.adset_id = a.adset_id
LEFT JOIN (SELECT DISTINCT ON (campaign_id) * FROM campaigns ORDER BY synced_at DESC) AS c
    ON c.campaign_id = s.campaign_id
