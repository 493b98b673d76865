-- uses: import_rows
SELECT ad_id, ad_name, date, created AS ad_created_time,
       DATE '2025-12-31' - created::DATE AS days_till_creative_launched,
       date - dayofweek(date)::INT AS week_first_day,
       min(created::DATE) OVER (PARTITION BY ad_name) AS adset_first_created_time
FROM import_rows
WHERE launched
