-- uses: report_entries
WITH firsts AS (
    SELECT ingest_seq, action_type, nullif(whole, 0) AS n
    FROM report_entries
    WHERE field = 'actions'
    QUALIFY position = min(position) OVER (PARTITION BY ingest_seq, action_type)
)
SELECT ingest_seq,
       coalesce(max(n) FILTER (action_type = 'purchase'), 0) AS purchases,
       coalesce(max(n) FILTER (action_type = 'omni_initiated_checkout'),
                max(n) FILTER (action_type = 'offsite_conversion.fb_pixel_initiate_checkout'),
                max(n) FILTER (action_type = 'initiations'), 0) AS initiated_checkout,
       coalesce(max(n) FILTER (action_type = 'add_to_cart'), 0) AS add_to_cart,
       coalesce(max(n) FILTER (action_type = 'video_view'), 0) AS three_second_video_plays
FROM insights LEFT JOIN firsts USING (ingest_seq)
GROUP BY ingest_seq
