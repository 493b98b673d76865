-- uses: import_rows
SELECT ad_name, date, sum(r.spend) AS spend, sum(r.revenue) AS revenue,
       sum(r.purchases)::BIGINT AS purchases,
       sum(sum(r.spend)) OVER so_far AS lifetime_spend,
       sum(sum(r.revenue)) OVER so_far AS lifetime_revenue,
       (sum(sum(r.purchases)) OVER so_far)::BIGINT AS lifetime_conversions
FROM import_rows AS r
WHERE launched
GROUP BY ad_name, date
WINDOW so_far AS (PARTITION BY ad_name ORDER BY date NULLS FIRST)
