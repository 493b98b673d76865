-- Every step of every brief's walk through its parents, up to a root or a repeated code.
WITH RECURSIVE parents AS (
    SELECT tokens[1] AS brief,
           min(tokens[4]) FILTER (regexp_full_match(tokens[4], 'B[0-9]{3,}')
                                  AND tokens[4] <> tokens[1]) AS parent
    FROM (SELECT DISTINCT string_split(ad_name, ' - ') AS tokens FROM ad_daily)
    WHERE regexp_full_match(tokens[1], 'B[0-9]{3,}')
    GROUP BY ALL
), walks AS (
    SELECT brief, [brief] AS path, parent AS ahead FROM parents
    UNION ALL
    SELECT walks.brief, path || [ahead], parent
    FROM walks LEFT JOIN parents ON parents.brief = ahead
    WHERE NOT list_contains(path, ahead)
)
SELECT brief, path[-1] AS reached, len(path) - 1 AS steps, ahead FROM walks
