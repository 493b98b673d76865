-- uses: report_entries
SELECT ingest_seq,
       coalesce(sum(whole) FILTER (field = 'video_play_actions' AND action_type = 'video_view'),
                0)::BIGINT AS video_plays,
       coalesce(first(whole ORDER BY position) FILTER (
                    field = 'video_p100_watched_actions' AND action_type = 'video_p100_watched'),
                0) AS video_plays_at_100_percent,
       coalesce(sum(number) FILTER (field = 'video_avg_time_watched_actions'), 0) / 1000
           AS video_average_play_time
FROM report_entries
GROUP BY ingest_seq
