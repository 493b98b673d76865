-- uses: import_rows
WITH totals AS (
    SELECT campaign_id, date_trunc('month', date)::DATE AS month_start, ad_name,
           sum(spend) AS spend, sum(r.revenue) AS revenue,
           sum(sum(r.revenue)) OVER (PARTITION BY campaign_id, month_start) AS all_revenue
    FROM import_rows AS r
    WHERE campaign_id IS NOT NULL AND ad_name IS NOT NULL AND date IS NOT NULL
    GROUP BY campaign_id, month_start, ad_name
)
SELECT campaign_id, month_start,
       rank() OVER (PARTITION BY campaign_id, month_start ORDER BY revenue DESC, ad_name) AS place,
       ad_name, spend, revenue, revenue / spend AS roas,
       revenue / nullif(all_revenue, 0) AS revenue_share
FROM totals
WHERE spend >= 100 AND revenue IS NOT NULL
QUALIFY place <= 3
