-- uses: winner_queue_rows
SELECT * EXCLUDE (level_num)
FROM winner_queue_rows AS own
ANTI JOIN reported_winners AS past
    ON past.ad_name = own.ad_name
   AND list_contains([own.winner_type] || ['Level 1', 'Level 2', 'Level 3'][level_num:],
                     past.winner_type)
