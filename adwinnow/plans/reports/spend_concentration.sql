-- uses: import_rows
WITH totals AS (
    SELECT ad_name, sum(spend) AS spend, coalesce(sum(revenue), 0) AS revenue
    FROM import_rows
    WHERE ad_name IS NOT NULL
    GROUP BY ad_name
)
SELECT ad_name, rank() OVER by_spend AS spend_rank, spend, revenue,
       sum(spend) OVER by_spend AS cumulative_spend,
       cumulative_spend / sum(spend) OVER () AS cumulative_spend_share,
       sum(revenue) OVER by_spend / nullif(sum(revenue) OVER (), 0) AS cumulative_revenue_share,
       CASE WHEN 100 * (cumulative_spend - spend) < 80 * sum(spend) OVER () THEN 'head'
            WHEN 100 * (cumulative_spend - spend) < 95 * sum(spend) OVER () THEN 'middle'
            ELSE 'tail' END AS tier
FROM totals
WHERE spend > 0
WINDOW by_spend AS (ORDER BY spend DESC, ad_name)
