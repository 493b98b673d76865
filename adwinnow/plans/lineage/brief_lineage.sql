-- uses: brief_walks
SELECT brief, min(ahead) FILTER (steps = 0) AS parent_brief,
       min(reached) FILTER (ahead IS NULL) AS root_brief,
       min(steps) FILTER (ahead IS NULL) AS depth,
       depth IS NULL AS in_loop
FROM brief_walks
GROUP BY brief
