-- uses: import_rows
WITH RECURSIVE recent AS (
    SELECT account_id, adset_id, sum(r.spend) AS spend, coalesce(sum(revenue), 0) AS revenue
    FROM import_rows AS r
    WHERE adset_id IS NOT NULL AND date BETWEEN '2025-12-18' AND '2025-12-31'
    GROUP BY ALL
    HAVING sum(r.spend) > 0
), bisection AS (
    SELECT DISTINCT account_id, 0::DOUBLE AS rate, 2::DOUBLE ** 64 AS step FROM recent
    UNION ALL
    SELECT account_id,
           if(sum(least(greatest((rate + step) * revenue, spend / 2), 2 * spend)) <= sum(spend),
              rate + step, rate),
           step / 2
    FROM bisection JOIN recent USING (account_id)
    WHERE step > 1e-20
    GROUP BY account_id, rate, step
)
SELECT recent.*, least(greatest(rate * revenue, spend / 2), 2 * spend) AS new_budget
FROM recent JOIN (SELECT account_id, max(rate) AS rate FROM bisection GROUP BY ALL)
    USING (account_id)
