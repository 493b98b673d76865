-- uses: report_entries, insight_base_metrics
WITH required AS (
    SELECT ingest_seq, unnest(['ad_id', 'ad_name', 'date_start', 'spend']) AS field,
           unnest([ad_id, ad_name, date_start, spend]) AS text
    FROM insights
), judged AS (
    SELECT ingest_seq, field, position,
           CASE WHEN field IN ('spend', 'clicks', 'impressions', 'inline_link_clicks') THEN
                    CASE WHEN number < 0 THEN 'negative'
                         WHEN number IS NULL AND text <> '' THEN 'unreadable' END
                WHEN field IN ('actions', 'video_play_actions', 'video_p100_watched_actions') THEN
                    CASE WHEN whole IS NULL THEN 'bad_entry' END
                WHEN number IS NULL THEN 'bad_entry' END AS problem,
           text AS raw_value
    FROM report_entries
)
SELECT * FROM judged WHERE problem IS NOT NULL
UNION ALL
SELECT ingest_seq, field, 0, 'missing', text FROM required WHERE coalesce(text, '') = ''
UNION ALL
SELECT ingest_seq, 'date_start', 0, 'unreadable', date_start
FROM insights JOIN insight_base_metrics USING (ingest_seq)
WHERE date_start <> '' AND day IS NULL
