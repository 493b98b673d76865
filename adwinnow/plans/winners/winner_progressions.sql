-- uses: winner_milestones
SELECT ad_name, level_num, achieved_date, lag(winner_type) OVER upwards AS previous_level,
       lag(achieved_date) OVER upwards AS previous_achievement_date,
       date_diff('month', previous_achievement_date, achieved_date) AS months_since_last_level,
       (months_since_last_level = 0) IS TRUE AS is_same_month_progression,
       (months_since_last_level <> 0) IS TRUE AS is_cross_month_progression,
       if(previous_level IS NULL, 'New Winner', string_agg(level_num, '>') OVER upwards)
           AS progression_path,
       (SELECT max(level_num) FROM winner_milestones AS other
        WHERE other.ad_name = own.ad_name
          AND last_day(other.achieved_date) = last_day(own.achieved_date)) AS month_max_level
FROM winner_milestones AS own
WINDOW upwards AS (PARTITION BY ad_name ORDER BY level_num)
