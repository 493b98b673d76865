-- uses: report_entries
WITH numbers AS (
    SELECT ingest_seq,
           coalesce(max(number) FILTER (field = 'clicks'), 0) AS clicks_all,
           coalesce(max(number) FILTER (field = 'inline_link_clicks'), 0) AS link_clicks,
           coalesce(max(money) FILTER (field = 'spend'), 0) AS amount_spent,
           coalesce(max(number) FILTER (field = 'impressions'), 0) AS impressions
    FROM report_entries
    GROUP BY ingest_seq
)
SELECT ingest_seq, account_id,
       coalesce(campaign_id, '') AS campaign_id, coalesce(campaign_name, '') AS campaign_name,
       coalesce(adset_id, '') AS adset_id, coalesce(adset_name, '') AS adset_name,
       coalesce(ad_id, '') AS ad_id, coalesce(ad_name, '') AS ad_name,
       numbers.* EXCLUDE (ingest_seq),
       CASE WHEN regexp_full_match(date_start[:10], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(date_start[:10] AS DATE) END AS day
FROM insights JOIN numbers USING (ingest_seq)
