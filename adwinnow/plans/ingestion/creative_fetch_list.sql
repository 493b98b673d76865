WITH needed AS (
    SELECT account_id, ad_id, count(*) AS record_count FROM insights WHERE ad_id <> '' GROUP BY ALL
)
SELECT account_id, ad_id, record_count, count(response_id) AS reply_count,
       last(status ORDER BY response_id)::BIGINT AS last_status,
       CASE WHEN reply_count = 0 THEN 'never_asked' WHEN last_status = 200 THEN 'answered'
            ELSE 'failed' END AS outcome
FROM needed LEFT JOIN creatives USING (ad_id)
GROUP BY account_id, ad_id, record_count
