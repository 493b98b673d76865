-- uses: extracted_records, account_fetch_check
FROM raw_extract
UNION ALL BY NAME
SELECT * EXCLUDE (ingest_seq), TIMESTAMP '2025-12-31' AS loaded_at,
       (SELECT coalesce(max(load_seq), 0) FROM raw_extract)
           + row_number() OVER (ORDER BY ingest_seq) AS load_seq
FROM extracted_records
WHERE NOT EXISTS (FROM account_fetch_check WHERE run_blocked)
