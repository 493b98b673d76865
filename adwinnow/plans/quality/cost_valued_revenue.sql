-- uses: extracted_records, report_entries
WITH marked AS (
    SELECT account_id, campaign_id, purchases_conversion_value AS amount,
           amount <> 0 AND ingest_seq NOT IN (
               SELECT ingest_seq FROM report_entries
               WHERE field = 'action_values' AND action_type IN ('purchase', 'omni_purchase')
                 AND money > 0) AS at_cost
    FROM extracted_records
)
SELECT account_id, campaign_id, count(*) AS records, count(*) FILTER (at_cost) AS records_at_cost,
       sum(amount) AS revenue, sum(if(at_cost, amount, 0)) AS revenue_at_cost,
       revenue_at_cost / nullif(revenue, 0) AS share_at_cost
FROM marked
GROUP BY account_id, campaign_id
