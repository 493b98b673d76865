-- uses: insight_base_metrics
SELECT base.*, refetch_day,
       refetch_day IS NULL
           AND (day IS NULL OR day BETWEEN '2025-12-01' AND '2025-12-31') AS in_range,
       base.account_id IN (SELECT account_id FROM ad_accounts WHERE enabled) AS requested
FROM insight_base_metrics AS base JOIN insights USING (ingest_seq)
