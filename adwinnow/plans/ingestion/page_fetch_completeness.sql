-- uses: ingest_insight_pages
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS reply FROM insight_pages
), judged AS (
    SELECT *,
           coalesce(json_type(reply, '$.data') = 'ARRAY'
               AND len([t FOR t IN json_type(reply, '$.data[*]') IF t <> 'OBJECT']) = 0, false) AS good,
           json_type(reply, '$.paging.cursors.after') = 'VARCHAR'
               AND (reply ->> '$.paging.cursors.after') <> '' AS announces
    FROM parsed
), fetches AS (
    SELECT account_id, fetch_day, count(*) AS landed_pages, count(*) FILTER (NOT good) AS bad_pages,
           greatest(1, max(if(good AND announces, page_no + 1, page_no))) AS expected_pages,
           coalesce(list(page_no) FILTER (good), []) AS covered
    FROM judged
    GROUP BY account_id, fetch_day
), gaps AS (
    SELECT *, [n FOR n IN range(1, expected_pages + 1) IF NOT list_contains(covered, n)] AS missing
    FROM fetches
)
SELECT * EXCLUDE (covered, missing), len(missing) AS missing_pages, missing[1] AS first_missing_page,
       (SELECT count(DISTINCT nullif(ad_id, '')) FROM ingest_insight_pages AS r
        WHERE r.account_id = gaps.account_id AND r.fetch_day = gaps.fetch_day) AS ad_count,
       len(missing) = 0 AS complete
FROM gaps
