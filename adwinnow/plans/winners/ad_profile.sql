-- uses: creative_summaries, ad_name_fields, ad_name_tags
SELECT s.ad_name, ad_id, campaign_id, campaign_name, adset_id, adset_name,
       creativetype AS creative_type, iteration_x_netnew AS iteration_netnew, copywriter,
       creativestrategist, actor, editor, week_tag, awareness, angle, hook, product, brief_number,
       date, ad_creative_link, platform_url
FROM creative_summaries AS s
JOIN ad_name_fields AS f ON f.ad_name IS NOT DISTINCT FROM s.ad_name
JOIN ad_name_tags AS t ON t.ad_name IS NOT DISTINCT FROM s.ad_name
