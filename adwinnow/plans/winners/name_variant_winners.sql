-- uses: canonical_names, highest_winner_level
WITH renamed AS (
    SELECT ad_daily.* REPLACE (canonical_name AS ad_name)
    FROM ad_daily JOIN canonical_names ON canonical_names.ad_name = ad_daily.ad_name
), merged AS (
    WITH ad_daily AS (FROM renamed) FROM {highest_winner_level}
)
SELECT canonical_name, count(*) AS variant_count,
       coalesce(max(single.level_num), 0) AS best_single_level,
       coalesce(max(merged.level_num), 0) AS merged_level,
       max(merged.achieved_date) AS merged_achieved_date, sum(net_spend) AS spend
FROM canonical_names
LEFT JOIN highest_winner_level AS single ON single.ad_name = canonical_names.ad_name
LEFT JOIN merged ON merged.ad_name = canonical_name
GROUP BY canonical_name
HAVING count(*) > 1
