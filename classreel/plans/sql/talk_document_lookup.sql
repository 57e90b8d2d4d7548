-- uses: catalog_build
SELECT seq, arg AS talk_id, _id IS NOT NULL AS is_found, catalog_build.* EXCLUDE (_id), avg_rating, num_votes
FROM read_requests
LEFT JOIN catalog_build ON _id = arg
LEFT JOIN talk_ratings ON talk_ratings.talk_id = _id
WHERE route = 'talk_detail'
