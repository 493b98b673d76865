-- uses: repaired_rows, campaign_taxonomy, ad_name_fields, ad_name_tags
SELECT ad_id, r.ad_name, campaign_id, r.campaign AS campaign_name, adset_id, adset_name,
       created AS adset_created_time, campaign_type, campaign_format, brief_number, hook,
       iteration_x_netnew, parent_brief_id, angle, creativetype, copywriter, na_col, editor,
       week_tag, awareness, ad_launch_date, product, subangle, creativestrategist, actor, script,
       mechanism, scrollstopper_3sec_vid_id, hook_text_3secs_id, rootcause,
       creative_thumbnail_url_fixed, creative_facebook_url_fixed, revenue,
       add_to_cart: actions_add_to_cart, initiate_checkout: actions_initiate_checkout, purchases,
       three_second_video_plays, average_play_time: video_avg_time_watched_actions_video_view,
       videoplaysat100: video_p100_watched_actions_video_view,
       video_plays: video_play_actions_video_view, clicks, impressions, link_clicks,
       ad_creative_link: link_url, spend, created AS ad_created_time, date,
       date - dayofweek(date)::INT AS week_first_day,
       DATE '2025-12-31' - created::DATE AS days_till_creative_launched,
       min(created::DATE) OVER (PARTITION BY r.ad_name) AS adset_first_created_time
FROM repaired_rows AS r
JOIN campaign_taxonomy AS c ON c.campaign IS NOT DISTINCT FROM r.campaign
JOIN ad_name_fields AS f ON f.ad_name IS NOT DISTINCT FROM r.ad_name
JOIN ad_name_tags AS t ON t.ad_name IS NOT DISTINCT FROM r.ad_name
WHERE launched
