-- uses: fetched_records, missing_account_days
SELECT DISTINCT ON (account_id, refetch_day, ad_id, day)
       ingest_seq, account_id, ad_id, day, amount_spent, NOT in_range AS backfilled
FROM fetched_records AS record
WHERE requested AND (in_range OR (
    (day IS NULL OR day = refetch_day)
    AND EXISTS (FROM missing_account_days AS gap
                WHERE gap.account_id = record.account_id AND gap.day = record.refetch_day)))
ORDER BY ingest_seq
