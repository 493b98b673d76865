-- uses: highest_winner_level, ad_name_tags
SELECT date_trunc('month', achieved_date)::DATE AS month_start, creativestrategist, editor,
       count(*) FILTER (level_num = 1) AS level_1, count(*) FILTER (level_num = 2) AS level_2,
       count(*) FILTER (level_num = 3) AS level_3, sum(bonus)::BIGINT AS total_bonus,
       sum(spend_at_level) AS spend_at_level, sum(revenue_at_level) AS revenue_at_level
FROM highest_winner_level JOIN ad_name_tags USING (ad_name)
GROUP BY ALL
