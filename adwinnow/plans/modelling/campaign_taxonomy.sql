WITH split AS (
    SELECT campaign,
           string_split(regexp_replace(campaign, '^[\pZ\s\v\x85]+|[\pZ\s\v\x85]+$', '', 'g'),
                        if(contains(campaign, '>'), '>', '-')) AS tokens
    FROM ad_daily
)
SELECT campaign, tokens[2] AS campaign_type, tokens[3] AS campaign_format, count(*) AS row_count
FROM split
GROUP BY ALL
