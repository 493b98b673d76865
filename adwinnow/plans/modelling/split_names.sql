-- Each distinct name with the tokens of its convention; the other convention's list is null.
SELECT ad_name, regexp_matches(ad_name, '^B[0-9]{3}') AS is_new,
       if(is_new, string_split(ad_name, ' - '), NULL) AS new_tokens,
       if(is_new, NULL, string_split(ad_name, '_')) AS old_tokens,
       translate(ad_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals
FROM (SELECT DISTINCT ad_name FROM ad_daily)
