-- uses: import_rows
WITH days AS (
    SELECT campaign_id, date, sum(spend) AS spent, sum(revenue) AS earned
    FROM import_rows
    WHERE campaign_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT campaign_id, count(*) AS day_count, sum(spent) AS spend, sum(earned) AS revenue,
       covar_pop(ln(earned), ln(spent)) / var_pop(ln(spent)) AS elasticity,
       avg(ln(earned)) - elasticity * avg(ln(spent)) AS intercept,
       elasticity * revenue / spend AS marginal_roas
FROM days
WHERE spent > 0 AND earned > 0
GROUP BY campaign_id
HAVING count(*) >= 10 AND 10 * max(spent) >= 11 * min(spent)
