-- uses: enlarged_raw_extract, highest_winner_level
WITH combined AS (
    WITH raw_extract AS (FROM enlarged_raw_extract) FROM {failover_raw_layer}
), scorecard AS (
    WITH raw_extract AS (FROM enlarged_raw_extract), ad_daily AS (FROM combined)
    FROM {winner_scorecard}
), origins AS (
    WITH ad_daily AS (FROM combined)
    SELECT ad_name, count(*) FILTER (origin = 'primary') AS primary_rows,
           count(*) FILTER (origin = 'fallback') AS fallback_rows
    FROM {import_rows}
    WHERE launched
    GROUP BY ad_name
)
SELECT s.ad_name, primary_rows, fallback_rows, lifetime_spend, lifetime_revenue, highest_level_num,
       highest_level_achieved_date, bonus_amount, alone.level_num AS primary_level_num,
       creative_thumbnail_url_fixed, creative_facebook_url_fixed
FROM scorecard AS s
JOIN origins ON origins.ad_name IS NOT DISTINCT FROM s.ad_name
LEFT JOIN highest_winner_level AS alone ON alone.ad_name = s.ad_name
