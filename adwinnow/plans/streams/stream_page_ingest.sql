-- uses: ingest_insight_pages
WITH insights AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY page_id, position) AS ingest_seq FROM ingest_insight_pages
)
SELECT DISTINCT ON (base.account_id, fetch_day, base.ad_id, day)
       base.account_id, fetch_day, base.ad_id, day, page_id, base.ad_name, amount_spent, purchases,
       purchases_conversion_value
FROM insights
JOIN {insight_base_metrics} AS base USING (ingest_seq)
JOIN {insight_action_counts} USING (ingest_seq)
JOIN {insight_action_revenue} USING (ingest_seq)
ORDER BY ingest_seq
