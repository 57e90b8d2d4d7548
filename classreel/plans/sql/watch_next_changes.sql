-- uses: ranked_candidates, submit_ratings
WITH ranks AS (
    SELECT source_id, id, rank AS was, rating AS old_rating, coalesce(avg_rating, 0) AS new_rating,
           row_number() OVER (PARTITION BY source_id
                              ORDER BY subject_match DESC, coalesce(avg_rating, 0) DESC, tag_match DESC, id) AS becomes
    FROM ranked_candidates JOIN submit_ratings ON talk_id = id
)
SELECT source_id, id, if(was <= 6, was, NULL) AS old_rank, if(becomes <= 6, becomes, NULL)::INT AS new_rank,
       CASE WHEN was > 6 THEN 'entered' WHEN becomes > 6 THEN 'dropped' WHEN becomes < was THEN 'up' ELSE 'down' END
           AS movement,
       old_rating, new_rating
FROM ranks
WHERE was <> becomes AND least(was, becomes) <= 6
