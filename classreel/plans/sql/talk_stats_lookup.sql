SELECT seq, arg AS talk_id, coalesce(num_votes, 0) AS num_votes, coalesce(avg_rating, 0) AS avg_rating
FROM read_requests LEFT JOIN talk_ratings ON talk_ratings.talk_id = arg
WHERE route = 'talk_stats' AND arg IN (SELECT id FROM talks)
