-- uses: ad_profile, creative_summaries, lifetime_totals, highest_winner_level, top_performer_months
SELECT p.ad_name, p.ad_id, p.campaign_id, p.campaign_name, p.adset_id, p.adset_name,
       p.ad_creative_link, creative_thumbnail_url_fixed: thumbnail,
       creative_facebook_url_fixed: link, creative_type, copywriter, creativestrategist, actor,
       editor, week_tag, awareness, angle, hook, product, brief_number,
       lifetime_spend: total_lifetime_spend, lifetime_revenue: total_lifetime_revenue,
       iteration_netnew, p.date, totals.* EXCLUDE (ad_name, net_spend, net_revenue),
       highest_winner_type: winner_type, highest_level_num: level_num,
       highest_level_achieved_date: achieved_date, COLUMNS('_at_level$'),
       COLUMNS('^(spend|revenue|roas)_at_level$') AS 'reported_\1',
       is_monthly_highest_flag: (achieved_date IS NOT NULL)::BIGINT,
       bonus_amount: coalesce(bonus, 0),
       was_monthly_top_performer: coalesce(was_monthly_top_performer, 0), months_as_top_performer
FROM ad_profile AS p
JOIN creative_summaries AS s ON s.ad_name IS NOT DISTINCT FROM p.ad_name
LEFT JOIN lifetime_totals AS totals ON totals.ad_name = p.ad_name
LEFT JOIN highest_winner_level AS best ON best.ad_name = p.ad_name
LEFT JOIN top_performer_months AS months ON months.ad_name = p.ad_name
