-- uses: repaired_rows
WITH RECURSIVE uses AS (
    SELECT DISTINCT ad_name, unnest(['id ' || nullif(ad_id, ''), 'url ' || own_thumbnail]) AS asset
    FROM repaired_rows
    WHERE ad_name <> ''
), reachable AS (
    SELECT ad_name, ad_name AS other FROM uses
    UNION
    SELECT reachable.ad_name, theirs.ad_name
    FROM reachable
    JOIN uses AS ours ON ours.ad_name = other
    JOIN uses AS theirs ON theirs.asset = ours.asset
), members AS (
    SELECT ad_name, min(other) AS group_name FROM reachable GROUP BY ad_name
)
SELECT ad_name, group_name, count(*) OVER together AS group_size,
       sum(sum(spend)) OVER together AS group_spend,
       sum(sum(revenue)) OVER together AS group_revenue
FROM members JOIN repaired_rows USING (ad_name)
GROUP BY ad_name, group_name
WINDOW together AS (PARTITION BY group_name)
