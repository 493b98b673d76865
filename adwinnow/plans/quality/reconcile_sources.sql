-- uses: import_rows, conform_raw_extract
WITH p AS (
    SELECT DISTINCT ON (account_id, date, ad_id) account_id, date, ad_id, spend, revenue
    FROM import_rows
    WHERE ad_id <> '' AND date IS NOT NULL
    ORDER BY synced_at DESC, spend DESC, revenue DESC
), f AS (
    SELECT account_id, date, ad_id, spend, action_values_omni_purchase AS revenue
    FROM conform_raw_extract
    WHERE ad_id <> '' AND date IS NOT NULL
), compared AS (
    SELECT account_id, date, ad_id, p.spend AS primary_spend, p.revenue AS primary_revenue,
           f.spend AS fallback_spend, f.revenue AS fallback_revenue,
           CASE WHEN f.ad_id IS NULL THEN 'primary_only' WHEN p.ad_id IS NULL THEN 'fallback_only'
                WHEN abs(coalesce(p.spend, 0) - coalesce(f.spend, 0)) <= 0.01
                 AND abs(coalesce(p.revenue, 0) - coalesce(f.revenue, 0)) <= 0.01 THEN 'match'
                ELSE 'differs' END AS verdict
    FROM p FULL JOIN f USING (account_id, date, ad_id)
)
SELECT * FROM compared
SEMI JOIN (SELECT account_id, date FROM p INTERSECT SELECT account_id, date FROM f)
    USING (account_id, date)
