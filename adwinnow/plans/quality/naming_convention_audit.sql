-- uses: split_names
WITH checked AS (
    SELECT ad_name, unnest([
        if(len(new_tokens) < 11 OR len(old_tokens) < 14, 'too_few_tokens', NULL),
        if(list_contains(coalesce(new_tokens, old_tokens), ''), 'empty_token', NULL),
        if(ad_name LIKE ' %' OR ad_name LIKE '% ', 'padded', NULL),
        if(regexp_matches(ad_name, '^b[0-9]{3}'), 'lower_case_brief', NULL),
        if(regexp_matches(ad_name, '[^\x00-\x7f]'), 'non_ascii', NULL),
        if(len(new_tokens) > 9 AND coalesce(try_cast(
               regexp_extract(new_tokens[10], '^WK ?([0-9]{1,2})$', 1) AS INT), 0)
               NOT BETWEEN 1 AND 53, 'bad_week', NULL)
    ]) AS problem
    FROM split_names
)
SELECT ad_name, problem, count(*) AS row_count, sum(spend) AS spend
FROM checked JOIN ad_daily USING (ad_name)
WHERE problem IS NOT NULL
GROUP BY ALL
