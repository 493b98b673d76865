WITH sent AS (
    SELECT ad_name, winner_type, min(sent_at) AS sent_at
    FROM alert_receipts
    WHERE status = 200
    GROUP BY ALL
), waiting AS (
    FROM unreported_winners ANTI JOIN reported_winners USING (ad_name, winner_type)
)
SELECT *, 'reported' AS state FROM reported_winners
UNION ALL
SELECT DISTINCT *, 'moved' FROM waiting JOIN sent USING (ad_name, winner_type)
UNION ALL
SELECT *, NULL, 'pending' FROM waiting ANTI JOIN sent USING (ad_name, winner_type)
