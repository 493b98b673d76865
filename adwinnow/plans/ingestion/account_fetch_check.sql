-- uses: fetched_records
WITH verdicts AS (
    SELECT account_id,
           count(*) FILTER (in_range) AS range_records,
           count(DISTINCT day) FILTER (in_range) AS days_present,
           count(DISTINCT ad_id) FILTER (in_range AND ad_id <> '') AS ad_count,
           count(*) FILTER (in_range AND day IS NULL) AS undated_records,
           count(*) FILTER (NOT in_range AND refetch_day IS NULL) AS out_of_range_records,
           CASE WHEN enabled IS NULL THEN 'unknown' WHEN NOT enabled THEN 'disabled'
                WHEN range_records = 0 THEN 'empty' WHEN days_present < 31 THEN 'gaps'
                ELSE 'complete' END AS verdict
    FROM fetched_records FULL JOIN ad_accounts USING (account_id)
    GROUP BY account_id, enabled
)
SELECT *, bool_or(verdict = 'empty') OVER () AS run_blocked FROM verdicts
