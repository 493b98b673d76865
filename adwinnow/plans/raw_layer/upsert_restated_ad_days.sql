-- uses: import_rows
WITH versions AS (
    SELECT *, synced_at < '2025-12-01' AS is_stored,
           row_number() OVER (PARTITION BY ad_id, date ORDER BY synced_at DESC, spend DESC,
               revenue DESC, purchases DESC, clicks DESC, impressions DESC) AS place
    FROM import_rows
    WHERE ad_id <> '' AND date IS NOT NULL
), earlier AS (
    SELECT DISTINCT ON (ad_id, date) * FROM versions WHERE is_stored ORDER BY place
)
SELECT v.ad_id, v.date, v.synced_at, v.spend, v.revenue, v.purchases, v.clicks, v.impressions,
       CASE WHEN v.is_stored THEN 'kept' WHEN e.is_stored THEN 'updated' ELSE 'inserted' END
           AS change,
       e.spend AS previous_spend, e.revenue AS previous_revenue
FROM versions AS v
LEFT JOIN earlier AS e ON e.ad_id = v.ad_id AND e.date = v.date AND e.place > v.place
WHERE v.place = 1
