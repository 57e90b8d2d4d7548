-- uses: ranked_candidates, talk_headlines
SELECT source_id, rank, id, title, speakers AS speaker,
       (SELECT min(url) FROM talk_images WHERE talk_images.id = talk_id) AS image,
       subjects, rating, subject_match, tag_match,
       if(subject_match > 0, 'Scelto perché affine a ' || shared[1], 'Consigliato dalla community') AS reason
FROM ranked_candidates JOIN talk_headlines ON talk_id = id
WHERE rank <= 6
