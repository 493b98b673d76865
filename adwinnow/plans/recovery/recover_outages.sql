-- uses: stream_sync_monitor, extracted_records, first_page_records
WITH offered AS (
    SELECT records.*, coalesce(day, refetch_day) AS date, 'from_insights' AS source
    FROM extracted_records AS records JOIN insights USING (ingest_seq)
    UNION ALL BY NAME
    SELECT *, fetch_day AS date, 'from_pages' AS source
    FROM first_page_records
    WHERE day IS NULL OR day = fetch_day
), requests AS (
    SELECT account_id, date,
           CASE WHEN EXISTS (FROM raw_extract AS r WHERE r.account_id = m.account_id AND r.day = m.date)
                THEN 'already_loaded'
                ELSE coalesce((SELECT min(source) FROM offered AS o
                               WHERE o.account_id = m.account_id AND o.date = m.date), 'open')
           END AS outcome
    FROM stream_sync_monitor AS m
    WHERE status = 'missing'
)
SELECT r.account_id, r.date, outcome, count(source) AS loaded_rows,
       count(*) FILTER (creative_thumbnail_url <> '') AS rows_with_thumbnail,
       coalesce(sum(amount_spent), 0) AS spend,
       coalesce(sum(purchases_conversion_value), 0) AS revenue,
       coalesce(sum(o.purchases), 0) AS purchases
FROM requests AS r
LEFT JOIN offered AS o ON (o.account_id, o.date, source) = (r.account_id, r.date, outcome)
GROUP BY r.account_id, r.date, outcome
