-- The distinct tags of each talk.
-- uses: talk_ids
SELECT DISTINCT talk_id, tag FROM talk_tags JOIN talk_ids ON talk_id = id WHERE tag IS NOT NULL
