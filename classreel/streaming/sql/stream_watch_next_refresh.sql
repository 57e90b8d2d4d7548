-- uses: rerated_candidates
SELECT source_id, rank, id, subject_match, rating, tag_match FROM rerated_candidates WHERE rank <= 6
