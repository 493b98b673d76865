-- uses: running_totals
SELECT ad_name, max(COLUMNS('^lifetime_.*')) AS 'total_\0',
       max(lifetime_revenue) / nullif(max(lifetime_spend), 0) AS lifetime_roas,
       sum(spend) AS net_spend, sum(revenue) AS net_revenue
FROM running_totals
WHERE ad_name IS NOT NULL
GROUP BY ad_name
