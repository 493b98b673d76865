SELECT DISTINCT ON (ad_name, winner_type)
       ad_name, winner_type, achieved_date, ad_id, spend, revenue, roas, bonus, campaign_name,
       creative_facebook_url,
       (SELECT count(*) FROM alert_receipts AS r
        WHERE r.ad_name = q.ad_name AND r.winner_type = q.winner_type) AS failed_attempts,
       sha256(length(ad_name) || ':' || ad_name || winner_type) AS alert_id,
       '{' || concat_ws(',',
           '"ad_name":' || to_json(ad_name), '"winner_type":' || to_json(winner_type),
           '"achieved_date":' || to_json(achieved_date), '"ad_id":' || to_json(ad_id),
           '"spend":' || spend, '"revenue":' || revenue, '"roas":' || roas, '"bonus":' || bonus,
           '"campaign_name":' || to_json(campaign_name),
           '"creative_facebook_url":' || to_json(creative_facebook_url)) || '}' AS message
FROM unreported_winners AS q
ANTI JOIN reported_winners USING (ad_name, winner_type)
ANTI JOIN (FROM alert_receipts WHERE status = 200) USING (ad_name, winner_type)
WHERE ad_name IS NOT NULL AND winner_type IS NOT NULL
ORDER BY achieved_date, ad_id, spend, revenue, roas, bonus, campaign_name, creative_facebook_url
