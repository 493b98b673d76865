-- uses: running_totals
SELECT strftime(date, '%Y-%m') AS month_year, ad_name,
       sum(spend) AS monthly_spend, sum(revenue) AS monthly_revenue,
       rank() OVER (PARTITION BY month_year ORDER BY sum(revenue) DESC, ad_name) AS revenue_rank
FROM running_totals
GROUP BY month_year, ad_name
HAVING sum(spend) >= 100
