-- uses: conform_raw_extract
SELECT *, 'primary' AS origin FROM ad_daily
UNION ALL
SELECT *, 'fallback' FROM conform_raw_extract ANTI JOIN ad_daily USING (account_id, date)
WHERE date IS NOT NULL
