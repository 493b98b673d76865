-- uses: monthly_revenue_ranking
SELECT ad_name, (min(revenue_rank) = 1)::BIGINT AS was_monthly_top_performer,
       string_agg(month_year, ', ' ORDER BY month_year) FILTER (revenue_rank = 1)
           AS months_as_top_performer,
       count(*) AS ranked_months, min(revenue_rank) AS best_rank
FROM monthly_revenue_ranking
WHERE ad_name IS NOT NULL
GROUP BY ad_name
