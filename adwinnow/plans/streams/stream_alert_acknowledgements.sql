WITH events AS (
    SELECT ad_name, winner_type, status, sent_at FROM alert_receipts
    UNION
    SELECT ad_name, winner_type, NULL, NULL FROM unreported_winners
)
SELECT ad_name, winner_type, bool_or(sent_at IS NULL) AS was_queued, count(sent_at) AS attempts,
       count(*) FILTER (status = 200) AS deliveries, min(sent_at) AS first_attempt_at,
       min(sent_at) FILTER (status = 200) AS delivered_at,
       CASE WHEN deliveries > 1 THEN 'delivered_again' WHEN deliveries = 1 THEN 'delivered'
            WHEN attempts > 0 THEN 'failing' ELSE 'waiting' END AS state
FROM events
WHERE ad_name IS NOT NULL AND winner_type IS NOT NULL
GROUP BY ad_name, winner_type
