-- uses: highest_winner_level
WITH known AS (
    SELECT ad_name,
           max(try_cast(regexp_extract(winner_type, '^Level ([123])( Winner)?$', 1) AS BIGINT)) AS n
    FROM (FROM reported_winners UNION ALL BY NAME FROM unreported_winners)
    GROUP BY ad_name
)
SELECT ad_name, winner_type, achieved_date, spend_at_level AS spend, revenue_at_level AS revenue,
       bonus, coalesce(n, 0) AS known_level
FROM highest_winner_level LEFT JOIN known USING (ad_name)
WHERE level_num > known_level
