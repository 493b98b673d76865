WITH expected AS (
    SELECT account_id,
           unnest(generate_series(DATE '2024-10-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
               AS date
    FROM ad_accounts
    WHERE enabled
)
SELECT account_id, date, count(synced_at) AS row_count,
       count(*) FILTER (synced_at::DATE > date + 1) AS late_rows,
       min(synced_at) AS first_synced_at, max(synced_at) AS last_synced_at,
       CASE row_count WHEN 0 THEN 'missing' WHEN late_rows THEN 'late' ELSE 'on_time' END AS status
FROM expected LEFT JOIN ad_daily USING (account_id, date)
GROUP BY account_id, date
