-- uses: repaired_rows
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY ad_name
        ORDER BY ad_id IS NULL, date, ad_id, campaign NULLS FIRST, campaign_id NULLS FIRST,
                 adset_id NULLS FIRST, adset_name NULLS FIRST) = 1 AS is_first
    FROM repaired_rows
    WHERE launched
)
SELECT ad_name, min(ad_id) FILTER (is_first) AS ad_id,
       coalesce(min(campaign_id) FILTER (is_first), min(campaign_id)) AS campaign_id,
       coalesce(min(campaign) FILTER (is_first), min(campaign)) AS campaign_name,
       coalesce(min(adset_id) FILTER (is_first), min(adset_id)) AS adset_id,
       coalesce(min(adset_name) FILTER (is_first), min(adset_name)) AS adset_name,
       max(date) AS date, max(link_url) FILTER (ad_name IS NOT NULL) AS ad_creative_link,
       max(creative_facebook_url_fixed) FILTER (ad_name IS NOT NULL AND regexp_matches(
           creative_facebook_url_fixed, '^https://(www\.)?social\.example')) AS platform_url,
       max(creative_thumbnail_url_fixed) AS thumbnail, max(creative_facebook_url_fixed) AS link
FROM placed
GROUP BY ad_name
