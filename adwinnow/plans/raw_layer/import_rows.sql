-- Every import row, with short names for its main measures and its creation time read.
SELECT *, action_values_omni_purchase AS revenue,
       actions_offsite_conversion_fb_pixel_purchase AS purchases,
       regexp_extract(
           ad_created_time,
           '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):?(\d\d))?)?$',
           ['day', 'time', 'sign', 'hours', 'minutes']) AS written,
       try_cast(trim(written['day'] || ' ' || written['time']) AS TIMESTAMP) - to_minutes(coalesce(
           try_cast(written['sign'] || written['hours'] AS INT) * 60
               + try_cast(written['sign'] || written['minutes'] AS INT), 0)) AS created,
       coalesce(created < '2026-01-01', ad_created_time IS NULL) AS launched
FROM ad_daily
