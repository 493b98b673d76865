-- uses: import_rows
WITH seen AS (
    FROM (SELECT *, DATE '2025-12-25' + unnest(range(7))::INT AS run_date FROM import_rows)
    WHERE ad_name IS NOT NULL AND synced_at::DATE <= run_date
      AND (ad_created_time IS NULL OR created::DATE <= run_date)
), running AS (
    SELECT run_date, ad_name, date AS achieved_date,
           sum(sum(seen.spend)) OVER so_far AS spend, sum(sum(seen.revenue)) OVER so_far AS revenue
    FROM seen
    GROUP BY run_date, ad_name, date
    WINDOW so_far AS (PARTITION BY run_date, ad_name ORDER BY date NULLS FIRST)
), best AS (
    SELECT DISTINCT ON (run_date, ad_name) *, 1 + (spend >= 5000)::INT + (spend >= 20000)::INT AS n
    FROM running
    WHERE spend >= 1000 AND 10 * revenue >= 16 * spend
    ORDER BY n DESC, achieved_date NULLS FIRST
), ids AS (
    SELECT run_date, ad_name, first(ad_id ORDER BY date, ad_id) AS ad_id
    FROM seen
    WHERE ad_id IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT run_date, ad_name, ad_id, format('Level {} Winner', n) AS winner_type, achieved_date,
           spend, revenue, [25, 50, 150][n]::BIGINT AS bonus,
           [winner_type] || ['Level 1', 'Level 2', 'Level 3'][n:] AS blocking
    FROM best LEFT JOIN ids USING (run_date, ad_name)
)
SELECT * EXCLUDE (blocking)
FROM candidates AS own
ANTI JOIN unreported_winners USING (ad_id, ad_name, achieved_date, winner_type)
ANTI JOIN reported_winners AS past
    ON past.ad_name = own.ad_name AND list_contains(blocking, past.winner_type)
QUALIFY ad_id IS NULL OR achieved_date IS NULL
     OR run_date = min(run_date) OVER (PARTITION BY ad_id, ad_name, achieved_date, winner_type)
