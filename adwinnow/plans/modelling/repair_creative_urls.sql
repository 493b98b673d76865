-- uses: repaired_rows
SELECT ad_id, ad_name, date, own_thumbnail, own_link,
       creative_thumbnail_url_fixed, creative_facebook_url_fixed,
       if(own_thumbnail IS NULL, other_source, 'own') AS thumbnail_source,
       if(own_link IS NULL, other_source, 'own') AS link_source
FROM repaired_rows
