-- uses: enlarged_raw_extract
WITH loads AS (
    FROM enlarged_raw_extract
), combined AS (
    WITH raw_extract AS (FROM loads) FROM {failover_raw_layer}
), merged AS (
    WITH raw_extract AS (FROM loads), ad_daily AS (FROM combined) FROM {enqueue_new_winners}
), alerts AS (
    WITH unreported_winners AS (FROM merged) FROM {dispatch_winner_alerts}
)
SELECT ad_name, winner_type, ad_id, achieved_date, spend, revenue, bonus,
       NOT EXISTS (FROM unreported_winners AS q
                   WHERE q.ad_name = alerts.ad_name AND q.winner_type = alerts.winner_type)
           AS newly_queued
FROM alerts
