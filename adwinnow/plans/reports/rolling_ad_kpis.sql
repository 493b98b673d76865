-- uses: import_rows
WITH days AS (
    SELECT DISTINCT ad_name, date FROM ad_daily
), nearby AS (
    SELECT days.*, days.date - r.date AS age, spend, revenue, clicks, impressions
    FROM days JOIN import_rows AS r
        ON r.ad_name = days.ad_name AND r.date BETWEEN days.date - 13 AND days.date
)
SELECT ad_name, date, count(DISTINCT age) FILTER (age < 7) AS active_days_7d,
       sum(spend) FILTER (age < 7) AS spend_7d, sum(revenue) FILTER (age < 7) AS revenue_7d,
       revenue_7d / nullif(spend_7d, 0) AS roas_7d,
       sum(clicks) FILTER (age < 7) / nullif(sum(impressions) FILTER (age < 7), 0) AS ctr_7d,
       sum(spend) FILTER (age >= 7) AS prior_spend_7d,
       sum(revenue) FILTER (age >= 7) / nullif(prior_spend_7d, 0) AS prior_roas_7d
FROM nearby
GROUP BY ad_name, date
