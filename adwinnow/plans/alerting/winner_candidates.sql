-- uses: winner_queue_rows, unreported_candidates, enqueue_new_winners
SELECT * EXCLUDE (level_num),
       CASE WHEN ad_name NOT IN (SELECT ad_name FROM unreported_candidates) THEN 'reported'
            WHEN ad_name IN (SELECT ad_name FROM enqueue_new_winners WHERE inserted) THEN 'new'
            ELSE 'queued' END AS outcome
FROM winner_queue_rows
