-- Every talk's related talks with what the two have in common.
-- uses: talk_subjects, tag_sets
WITH pairs AS (SELECT DISTINCT link.id AS source_id, talk.id FROM related_videos link JOIN talks talk USING (slug))
SELECT source_id, id, candidate.subjects,
       list_filter(candidate.subjects, lambda name: list_contains(origin.subjects, name)) AS shared,
       len(shared)::INT AS subject_match,
       (SELECT count(*) FROM tag_sets a JOIN tag_sets b USING (tag) WHERE a.talk_id = source_id AND b.talk_id = id)::INT
           AS tag_match
FROM pairs
JOIN talk_subjects origin ON origin.talk_id = source_id
JOIN talk_subjects candidate ON candidate.talk_id = id
