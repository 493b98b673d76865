WITH present AS (
    SELECT DISTINCT account_id, date, ad_id FROM ad_daily WHERE ad_id <> '' AND date IS NOT NULL
), delivered AS (
    SELECT account_id, date, count(*) AS ads_present FROM present GROUP BY ALL
), lifetimes AS (
    SELECT account_id, ad_id, min(date) AS first_day, max(date) AS last_day FROM present GROUP BY ALL
), absent AS (
    SELECT account_id, date, ad_id FROM delivered JOIN lifetimes USING (account_id)
    WHERE date BETWEEN first_day AND last_day
    EXCEPT FROM present
), missing AS (
    SELECT account_id, date, count(*) AS ads_missing
    FROM absent ASOF LEFT JOIN ads ON ads.ad_id = absent.ad_id AND synced_at < (date + 1)::TIMESTAMP
    WHERE coalesce(status, 'ACTIVE') = 'ACTIVE'
    GROUP BY ALL
)
SELECT *, ads_missing / (ads_present + ads_missing) AS missing_share
FROM delivered JOIN missing USING (account_id, date)
