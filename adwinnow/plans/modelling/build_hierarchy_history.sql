WITH a AS (SELECT DISTINCT * FROM ads),
s AS (SELECT DISTINCT * FROM adsets),
c AS (SELECT DISTINCT * FROM campaigns),
instants AS (
    SELECT ad_id, synced_at AS instant FROM a
    UNION SELECT ad_id, s.synced_at FROM a JOIN s USING (adset_id)
    UNION SELECT ad_id, c.synced_at FROM a JOIN s USING (adset_id) JOIN c USING (campaign_id)
), states AS (
    SELECT i.ad_id, instant AS valid_from, struct_pack(
        a.ad_name, a.adset_id, s.adset_name, s.daily_budget, s.campaign_id,
        campaign_name := c.campaign, account_id := c.account_id,
        is_active := coalesce(a.status = 'ACTIVE' AND s.status = 'ACTIVE' AND c.status = 'ACTIVE', false)
    ) AS state
    FROM instants AS i
    ASOF JOIN a ON a.ad_id = i.ad_id AND a.synced_at <= instant
    ASOF LEFT JOIN s ON s.adset_id = a.adset_id AND s.synced_at <= instant
    ASOF LEFT JOIN c ON c.campaign_id = s.campaign_id AND c.synced_at <= instant
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ad_id ORDER BY valid_from)
)
SELECT ad_id, row_number() OVER in_order AS version, valid_from,
       lead(valid_from) OVER in_order AS valid_to, state.*
FROM changes
WINDOW in_order AS (PARTITION BY ad_id ORDER BY valid_from)
