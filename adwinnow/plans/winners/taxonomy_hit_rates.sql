-- uses: lifetime_totals, highest_winner_level, ad_name_fields, ad_name_tags
WITH names AS (
    FROM lifetime_totals
    JOIN ad_name_fields USING (ad_name)
    JOIN ad_name_tags USING (ad_name)
    LEFT JOIN highest_winner_level USING (ad_name)
)
SELECT dimension, value, count(*) AS name_count, count(level_num) AS winners,
       winners / name_count AS hit_rate, sum(net_spend) AS spend, sum(net_revenue) AS revenue,
       revenue / nullif(spend, 0) AS roas
FROM names UNPIVOT INCLUDE NULLS (value FOR dimension IN (
    angle, hook, awareness, copywriter, product, creativestrategist, iteration_x_netnew))
GROUP BY dimension, value
