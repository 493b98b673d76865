-- uses: import_rows, thumbnail_lookup
SELECT own.*,
       nullif(regexp_replace(own.creative_thumbnail_url,
           '^[\pZ\s\v\x85]+|[\pZ\s\v\x85]+$', '', 'g'),
              '') AS own_thumbnail,
       nullif(regexp_replace(link_url, '^[\pZ\s\v\x85]+|[\pZ\s\v\x85]+$', '', 'g'), '') AS own_link,
       coalesce(own_thumbnail, lookup.creative_thumbnail_url) AS creative_thumbnail_url_fixed,
       coalesce(own_link, lookup.creative_facebook_url) AS creative_facebook_url_fixed,
       if(lookup.ad_name IS NULL, 'none', 'lookup') AS other_source
FROM import_rows AS own LEFT JOIN thumbnail_lookup AS lookup ON lookup.ad_name = own.ad_name
