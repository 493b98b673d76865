WITH timed AS (
    SELECT *, video_avg_time_watched_actions_video_view AS played,
           if(isfinite(played) AND video_play_actions_video_view > 0,
              video_play_actions_video_view, NULL) AS weight
    FROM ad_daily
), totals AS (
    SELECT ad_name, sum(impressions)::BIGINT AS impressions,
           sum(link_clicks)::BIGINT AS link_clicks,
           sum(three_second_video_plays)::BIGINT AS three_second_video_plays,
           sum(video_p100_watched_actions_video_view)::BIGINT AS complete_plays,
           sum(actions_add_to_cart)::BIGINT AS carts,
           sum(actions_initiate_checkout)::BIGINT AS checkouts,
           sum(actions_offsite_conversion_fb_pixel_purchase)::BIGINT AS purchases,
           sum(played * weight) / sum(weight) AS mean_play_seconds
    FROM timed
    GROUP BY ad_name
)
SELECT * EXCLUDE (mean_play_seconds),
       three_second_video_plays / nullif(impressions, 0) AS hook_rate,
       complete_plays / nullif(three_second_video_plays, 0) AS hold_rate,
       link_clicks / nullif(impressions, 0) AS link_ctr,
       carts / nullif(link_clicks, 0) AS cart_rate,
       checkouts / nullif(carts, 0) AS checkout_rate,
       purchases / nullif(checkouts, 0) AS purchase_rate, mean_play_seconds
FROM totals
