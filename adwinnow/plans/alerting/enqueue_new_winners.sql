-- uses: unreported_candidates
SELECT *, false AS inserted FROM unreported_winners
UNION ALL
SELECT *, true FROM unreported_candidates
ANTI JOIN unreported_winners USING (ad_id, ad_name, achieved_date, winner_type)
