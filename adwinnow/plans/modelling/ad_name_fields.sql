-- uses: split_names
SELECT ad_name, coalesce(new_tokens[1], old_tokens[1]) AS brief_number, new_tokens[2] AS hook,
       new_tokens[4] AS parent_brief_id, coalesce(new_tokens[5], old_tokens[6]) AS angle,
       coalesce(new_tokens[7], old_tokens[7]) AS copywriter, if(is_new, 'NA', NULL) AS na_col,
       new_tokens[10] AS week_tag, new_tokens[11] AS awareness, old_tokens[4] AS subangle,
       old_tokens[9] AS actor, old_tokens[10] AS script, old_tokens[11] AS mechanism,
       old_tokens[12] AS scrollstopper_3sec_vid_id, old_tokens[13] AS hook_text_3secs_id,
       old_tokens[14] AS rootcause
FROM split_names
