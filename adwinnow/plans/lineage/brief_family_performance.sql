-- uses: brief_walks, brief_lineage, lifetime_totals, highest_winner_level
SELECT reached AS brief, count(DISTINCT walk.brief) - 1 AS descendants, max(steps) AS generations,
       coalesce(sum(net_spend) FILTER (steps = 0), 0) AS own_spend,
       coalesce(sum(net_spend), 0) AS family_spend, coalesce(sum(net_revenue), 0) AS family_revenue,
       count(level_num) AS family_winners
FROM brief_walks AS walk
LEFT JOIN lifetime_totals ON split_part(ad_name, ' - ', 1) = walk.brief
LEFT JOIN highest_winner_level USING (ad_name)
WHERE reached IN (SELECT brief FROM brief_lineage WHERE NOT in_loop)
GROUP BY reached
