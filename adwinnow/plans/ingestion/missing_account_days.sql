-- uses: fetched_records
WITH gaps AS (
    SELECT account_id, DATE '2025-12-01' + unnest(range(31))::INT AS day
    FROM (SELECT DISTINCT account_id FROM fetched_records WHERE in_range AND requested)
    EXCEPT
    SELECT account_id, day FROM fetched_records WHERE in_range
)
SELECT gaps.account_id, day, count(ingest_seq) AS refetch_records
FROM gaps LEFT JOIN insights ON insights.account_id = gaps.account_id AND refetch_day = day
GROUP BY ALL
