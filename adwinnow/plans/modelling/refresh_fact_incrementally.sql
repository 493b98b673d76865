-- uses: import_rows
SELECT ad_name, count(*) FILTER (NOT added) AS rows_before, count(*) AS rows_after,
       sum(spend) AS spend_after, min(date) FILTER (added) AS oldest_added_date,
       min(created::DATE) FILTER (NOT added) AS first_created_before,
       min(created::DATE) AS first_created_after,
       if(first_created_before IS DISTINCT FROM first_created_after, rows_before, 0)
           AS rows_corrected
FROM (SELECT *, synced_at >= '2025-12-01' AS added FROM import_rows WHERE launched)
GROUP BY ad_name
HAVING bool_or(added)
