-- uses: qualifying_days
SELECT DISTINCT ON (ad_name, level_num) * FROM qualifying_days ORDER BY achieved_date NULLS FIRST
