-- uses: report_entries, insight_base_metrics
SELECT campaign_id, day, action_type,
       coalesce(sum(whole) FILTER (field = 'actions'), 0)::BIGINT AS action_count,
       coalesce(sum(money) FILTER (field = 'action_values'), 0) AS action_value,
       count(*) AS entries,
       count(*) FILTER (if(field = 'actions', whole IS NULL, money IS NULL)) AS bad_entries
FROM report_entries JOIN insight_base_metrics USING (ingest_seq)
WHERE field IN ('actions', 'action_values') AND entry IS NOT NULL
GROUP BY ALL
