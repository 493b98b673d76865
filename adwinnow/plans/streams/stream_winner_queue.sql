-- uses: unreported_candidates
SELECT ad_name, ad_id, winner_type, achieved_date, spend, revenue, bonus FROM unreported_candidates
