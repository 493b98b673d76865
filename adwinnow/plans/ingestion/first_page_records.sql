-- uses: ingest_insight_pages
WITH insights AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY page_id, position) AS ingest_seq FROM ingest_insight_pages
)
SELECT DISTINCT ON (records.account_id, fetch_day, records.ad_id, day) records.*, fetch_day
FROM {typed_records} AS records JOIN insights USING (ingest_seq)
ORDER BY ingest_seq
