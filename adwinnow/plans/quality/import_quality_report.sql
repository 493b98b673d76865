-- uses: import_rows
SELECT account_id, date_trunc('month', date)::DATE AS month_start, count(*) AS row_count,
       count(*) FILTER (coalesce(ad_id, '') = '') AS no_ad_id,
       count(*) FILTER (coalesce(ad_name, '') = '') AS no_ad_name,
       count(*) - count(DISTINCT whole_row) AS exact_repeats,
       count(date) FILTER (ad_id <> '')
           - count(DISTINCT (ad_id, date)) FILTER (ad_id <> '' AND date IS NOT NULL)
               AS surplus_rows,
       count(*) FILTER (synced_at::DATE > date + 1) AS late_rows,
       count(*) FILTER (spend < 0 OR revenue < 0) AS negative_money,
       count(*) FILTER (clicks > impressions) AS clicks_over_impressions,
       count(*) FILTER (NOT launched) AS dropped_rows
FROM import_rows AS whole_row
GROUP BY ALL
