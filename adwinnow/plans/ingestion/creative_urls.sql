WITH latest AS (
    SELECT DISTINCT ON (ad_id) ad_id,
           CASE WHEN status = 200 AND json_valid(body) THEN body::JSON -> '$.creative' END AS reply
    FROM creatives
    WHERE ad_id <> ''
    ORDER BY response_id DESC
)
SELECT ad_id,
       coalesce(nullif(reply ->> '$.object_story_spec.link_data.link', ''),
                nullif(reply ->> '$.object_story_spec.video_data.link', ''),
                'https://www.social.example/'
                    || nullif(reply ->> '$.effective_object_story_id', ''),
                '') AS creative_facebook_url,
       coalesce(nullif(reply ->> '$.thumbnail_url', ''), reply ->> '$.image_url', '')
           AS creative_thumbnail_url
FROM latest
