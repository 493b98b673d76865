WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON -> '$.data' END AS data
    FROM insight_pages
), elements AS (
    SELECT *, json_extract(data, '$[*]') AS elements FROM pages WHERE json_type(data) = 'ARRAY'
), records AS (
    SELECT page_id, account_id, fetch_day, page_no,
           generate_subscripts(elements, 1) - 1 AS position, unnest(elements) AS record
    FROM elements
    WHERE len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0
), with_lists AS (
    SELECT *, [
        CASE WHEN json_type(list) = 'ARRAY'
              AND len([t FOR t IN json_type(list, '$[*]') IF t <> 'OBJECT']) = 0
             THEN from_json(list, '[{"action_type": "VARCHAR", "value": "VARCHAR"}]') END
        FOR list IN json_extract(record, [
            'actions', 'action_values', 'cost_per_action_type', 'video_play_actions',
            'video_p100_watched_actions', 'video_avg_time_watched_actions'])
    ] AS lists
    FROM records
)
SELECT page_id, position, account_id, fetch_day, page_no,
       record ->> 'campaign_id' AS campaign_id, record ->> 'campaign_name' AS campaign_name,
       record ->> 'adset_id' AS adset_id, record ->> 'adset_name' AS adset_name,
       record ->> 'ad_id' AS ad_id, record ->> 'ad_name' AS ad_name,
       record ->> 'spend' AS spend, record ->> 'clicks' AS clicks,
       record ->> 'impressions' AS impressions,
       lists[1] AS actions, lists[2] AS action_values, lists[3] AS cost_per_action_type,
       lists[4] AS video_play_actions, lists[5] AS video_p100_watched_actions,
       lists[6] AS video_avg_time_watched_actions,
       record ->> 'date_start' AS date_start, record ->> 'inline_link_clicks' AS inline_link_clicks
FROM with_lists
