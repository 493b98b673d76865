-- Every value of every record, from plain fields and action lists, with its typed readings.
WITH lists AS (
    SELECT ingest_seq,
           unnest(['actions', 'action_values', 'cost_per_action_type', 'video_play_actions',
                   'video_p100_watched_actions', 'video_avg_time_watched_actions']) AS field,
           unnest([actions, action_values, cost_per_action_type, video_play_actions,
                   video_p100_watched_actions, video_avg_time_watched_actions]) AS entries
    FROM insights
), entries AS (
    SELECT ingest_seq, field, generate_subscripts(entries, 1) - 1 AS position,
           unnest(entries) AS entry
    FROM lists
    UNION ALL
    SELECT ingest_seq, unnest(['spend', 'clicks', 'impressions', 'inline_link_clicks']), 0,
           {action_type: NULL::VARCHAR,
            value: unnest([spend, clicks, impressions, inline_link_clicks])}
    FROM insights
)
SELECT *, entry.action_type AS action_type, entry.value AS text,
       CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]{1,11} *')
            THEN try_cast(text AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND abs(try_cast(text AS DOUBLE)) < 1e11
            THEN try_cast(text AS DOUBLE) END AS number,
       CASE WHEN number IS NOT NULL THEN try_cast(trim(text) AS DECIMAL(18, 6)) END AS money
FROM entries
