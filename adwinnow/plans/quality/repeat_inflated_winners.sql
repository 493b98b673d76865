-- uses: import_rows, highest_winner_level
WITH current_rows AS (
    SELECT * EXCLUDE (revenue, purchases, written, created, launched)
    FROM import_rows
    WHERE launched
    QUALIFY coalesce(ad_id, '') = '' OR date IS NULL OR 1 = row_number() OVER (
        PARTITION BY ad_id, date ORDER BY synced_at DESC, spend DESC, revenue DESC, purchases DESC,
                                          clicks DESC, impressions DESC, ad_name DESC)
), clean AS (
    WITH ad_daily AS (FROM current_rows) FROM {highest_winner_level}
)
SELECT ad_name, coalesce(counted.level_num, 0) AS counted_level,
       counted.achieved_date AS counted_date, coalesce(counted.bonus, 0) AS counted_bonus,
       coalesce(clean.level_num, 0) AS deduplicated_level,
       clean.achieved_date AS deduplicated_date, coalesce(clean.bonus, 0) AS deduplicated_bonus
FROM highest_winner_level AS counted FULL JOIN clean USING (ad_name)
WHERE counted_level <> deduplicated_level OR counted_date IS DISTINCT FROM deduplicated_date
