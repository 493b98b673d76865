-- uses: highest_winner_level, lifetime_totals
WITH history AS (
    SELECT ad_name,
           coalesce(try_cast(regexp_extract(winner_type, '^Level ([123])( Winner)?$', 1) AS BIGINT),
                    0) AS reported_level,
           count(*) AS times_reported, sum(bonus)::BIGINT AS bonus_reported,
           min(achieved_date) AS first_achieved_date
    FROM reported_winners
    GROUP BY ALL
)
SELECT history.*, coalesce(level_num, 0) AS current_level,
       CASE WHEN reported_level = 0 THEN 'bad_label' WHEN known.ad_name IS NULL THEN 'unknown_name'
            WHEN current_level < reported_level THEN 'unsupported'
            WHEN times_reported > 1 THEN 'repeated' ELSE 'ok' END AS verdict
FROM history
LEFT JOIN highest_winner_level AS best ON best.ad_name = history.ad_name
LEFT JOIN lifetime_totals AS known ON known.ad_name = history.ad_name
