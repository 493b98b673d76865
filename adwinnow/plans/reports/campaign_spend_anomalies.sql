WITH days AS (
    SELECT campaign_id, date, sum(spend) AS spend FROM ad_daily WHERE spend IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT own.campaign_id, own.date, own.spend, count(*) AS history_days,
           median(2 * past.spend) AS twice_median
    FROM days AS own JOIN days AS past
        ON past.campaign_id = own.campaign_id AND past.date BETWEEN own.date - 28 AND own.date - 1
    GROUP BY ALL
)
SELECT * EXCLUDE (twice_median), twice_median / 2 AS median_spend, spend / median_spend AS ratio,
       CASE WHEN 2 * spend >= 5 * twice_median THEN 'spike'
            WHEN 10 * spend <= twice_median THEN 'drop' END AS kind
FROM compared
WHERE history_days >= 7 AND twice_median > 0 AND kind IS NOT NULL
