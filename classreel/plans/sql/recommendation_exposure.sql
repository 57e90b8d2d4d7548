-- uses: ranked_candidates
WITH demand AS (SELECT arg AS source_id, count(*) AS asked FROM read_requests WHERE route = 'watch_next' GROUP BY arg)
SELECT talk_id, count(id) AS candidate_of, count(*) FILTER (rank <= 6) AS listed_by,
       count(*) FILTER (rank = 1) AS first_for, coalesce(sum(asked) FILTER (rank <= 6), 0)::BIGINT AS impressions
FROM talk_ids LEFT JOIN ranked_candidates ON id = talk_id LEFT JOIN demand USING (source_id)
GROUP BY talk_id
