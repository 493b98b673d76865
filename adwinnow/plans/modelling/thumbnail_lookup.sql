SELECT DISTINCT ON (ad_name) ad_name, creative_thumbnail_url, creative_facebook_url,
       count(*) OVER same_name AS source_rows,
       count(DISTINCT (creative_thumbnail_url, creative_facebook_url)) OVER same_name
           AS distinct_pairs
FROM raw_extract
WINDOW same_name AS (PARTITION BY ad_name)
ORDER BY creative_thumbnail_url DESC, creative_facebook_url DESC
