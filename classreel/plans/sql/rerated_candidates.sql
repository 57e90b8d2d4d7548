-- All candidates in order under the ratings after all requests, also beyond the sixth.
-- uses: scored_candidates, submit_ratings
SELECT scored_candidates.*, coalesce(avg_rating, 0) AS rating,
       row_number() OVER (PARTITION BY source_id
                          ORDER BY subject_match DESC, coalesce(avg_rating, 0) DESC, tag_match DESC, id)::INT AS rank
FROM scored_candidates JOIN submit_ratings ON talk_id = id
