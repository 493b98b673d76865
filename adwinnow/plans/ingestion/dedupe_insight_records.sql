-- uses: fetched_records
SELECT account_id, refetch_day, ad_id, day, min(ingest_seq) AS ingest_seq,
       first(amount_spent ORDER BY ingest_seq) AS amount_spent, count(*) AS copies,
       count(DISTINCT amount_spent) > 1 AS spend_differs
FROM fetched_records
GROUP BY ALL
