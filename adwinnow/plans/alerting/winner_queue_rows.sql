-- uses: highest_winner_level, ad_profile
SELECT ad_id, ad_name, spend: spend_at_level, revenue: revenue_at_level, campaign_name,
       roas: roas_at_level, editor, brief_type: creative_type, segment: 'Default',
       creative_facebook_url: platform_url, achieved_date, winner_type, bonus,
       is_same_month_progression: false, is_cross_month_progression: false,
       previous_level: NULL::VARCHAR, previous_achievement_date: NULL::DATE,
       months_since_last_level: NULL::BIGINT, progression_path: 'New Winner', level_num
FROM highest_winner_level JOIN ad_profile USING (ad_name)
