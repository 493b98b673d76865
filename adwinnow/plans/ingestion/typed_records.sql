-- uses: insight_base_metrics, insight_action_counts
-- uses: insight_action_revenue, insight_video_metrics, creative_urls
SELECT ingest_seq, account_id, campaign_id, campaign_name, ad_id, ad_name, adset_id, adset_name,
       clicks_all, link_clicks, amount_spent, impressions, video_plays, video_plays_at_100_percent,
       three_second_video_plays, video_average_play_time, purchases, purchases_conversion_value,
       initiated_checkout, initiated_checkout_value, add_to_cart, add_to_cart_value,
       coalesce(creative_facebook_url, '') AS creative_facebook_url, '' AS country, '' AS currency,
       coalesce(creative_thumbnail_url, '') AS creative_thumbnail_url,
       NULL::TIMESTAMP AS adset_creation_time, day
FROM insight_base_metrics
JOIN insight_action_counts USING (ingest_seq)
JOIN insight_action_revenue USING (ingest_seq)
JOIN insight_video_metrics USING (ingest_seq)
LEFT JOIN creative_urls USING (ad_id)
