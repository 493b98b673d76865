-- uses: winner_milestones
SELECT DISTINCT ON (ad_name) *, [25, 50, 150][level_num]::BIGINT AS bonus
FROM winner_milestones
ORDER BY level_num DESC
