-- uses: first_page_records
SELECT * EXCLUDE (ingest_seq, fetch_day)
FROM first_page_records
WHERE account_id IN (SELECT account_id FROM ad_accounts WHERE enabled)
  AND fetch_day BETWEEN '2025-11-01' AND '2025-11-30'
  AND (day IS NULL OR day BETWEEN '2025-11-01' AND '2025-11-30')
