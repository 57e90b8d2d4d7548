-- uses: catalog_build, submit_ratings
SELECT catalog_build.* RENAME (published_at AS "publishedAt"), avg_rating, num_votes
FROM catalog_build JOIN submit_ratings ON talk_id = _id
