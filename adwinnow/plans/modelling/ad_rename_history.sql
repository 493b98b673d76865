WITH days AS (
    SELECT ad_id, date, last(ad_name ORDER BY synced_at, ad_name) AS ad_name
    FROM ad_daily
    WHERE ad_id <> '' AND ad_name <> '' AND date IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY date)
            - row_number() OVER (PARTITION BY ad_id, ad_name ORDER BY date) AS island
    FROM days
), runs AS (
    SELECT ad_id, ad_name, island, min(date) AS valid_from, count(*) AS days_reported
    FROM islands
    GROUP BY ALL
)
SELECT ad_id, row_number() OVER in_order AS version, ad_name, valid_from,
       lead(valid_from) OVER in_order AS valid_to, days_reported
FROM runs
WINDOW in_order AS (PARTITION BY ad_id ORDER BY valid_from)
