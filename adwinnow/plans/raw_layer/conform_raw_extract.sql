WITH newest AS (
    SELECT DISTINCT ON (account_id, ad_id, day) *, [
        CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND abs(try_cast(t AS DOUBLE)) < 1e11 THEN trim(t) END
        FOR t IN [amount_spent, purchases_conversion_value, video_average_play_time, clicks_all,
                  impressions, link_clicks, add_to_cart, initiated_checkout, purchases,
                  three_second_video_plays, video_plays_at_100_percent, video_plays]
    ] AS readable, [trunc(t::DOUBLE)::BIGINT FOR t IN readable[4:]] AS counts
    FROM raw_extract
    ORDER BY load_seq DESC
)
SELECT ad_id, ad_name, campaign_id, campaign_name AS campaign, adset_id, adset_name,
       NULL::VARCHAR AS ad_created_time, day AS date, creative_thumbnail_url,
       creative_facebook_url AS link_url, readable[1]::DECIMAL(18, 6) AS spend,
       readable[2]::DECIMAL(18, 6) AS action_values_omni_purchase,
       counts[1] AS clicks, counts[2] AS impressions, counts[3] AS link_clicks,
       counts[4] AS actions_add_to_cart, counts[5] AS actions_initiate_checkout,
       counts[6] AS actions_offsite_conversion_fb_pixel_purchase,
       counts[7] AS three_second_video_plays,
       readable[3]::DOUBLE AS video_avg_time_watched_actions_video_view,
       counts[8] AS video_p100_watched_actions_video_view,
       counts[9] AS video_play_actions_video_view, account_id, loaded_at AS synced_at
FROM newest
