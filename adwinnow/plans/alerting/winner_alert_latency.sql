-- uses: import_rows
WITH named AS (FROM import_rows WHERE launched AND ad_name IS NOT NULL),
instants AS (SELECT DISTINCT ad_name, synced_at AS instant FROM named),
known AS (
    SELECT i.ad_name, instant, date, sum(sum(spend)) OVER so_far AS spent,
           sum(sum(revenue)) OVER so_far AS earned
    FROM instants AS i JOIN named AS r ON r.ad_name = i.ad_name AND r.synced_at <= instant
    GROUP BY i.ad_name, instant, date
    WINDOW so_far AS (PARTITION BY i.ad_name, instant ORDER BY date NULLS FIRST)
), levels AS (
    SELECT DISTINCT ON (ad_name, instant) ad_name, instant, date,
           if(spent >= 1000 AND 10 * earned >= 16 * spent,
              1 + (spent >= 5000)::INT + (spent >= 20000)::INT, 0) AS level_num
    FROM known
    ORDER BY level_num DESC, date NULLS FIRST
), firsts AS (
    SELECT DISTINCT ON (ad_name, level_num) * FROM levels WHERE level_num > 0 ORDER BY instant
), delivered AS (
    SELECT *, (SELECT min(sent_at) FROM alert_receipts AS r
               WHERE status = 200 AND r.ad_name = f.ad_name
                 AND winner_type IN ('Level ' || level_num, 'Level ' || level_num || ' Winner')
              ) AS delivered_at
    FROM firsts AS f
)
SELECT ad_name, level_num, date AS achieved_date, instant AS detectable_at, delivered_at,
       instant::DATE - date AS data_lag_days, delivered_at::DATE - instant::DATE AS alert_lag_days,
       last_level >= level_num AS still_earned
FROM delivered
JOIN (SELECT ad_name, arg_max(level_num, instant) AS last_level FROM levels GROUP BY ad_name)
    USING (ad_name)
