-- uses: tag_sets
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS talks FROM tag_sets)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS talks_both, a.talks AS talks_a, b.talks AS talks_b,
       count(*) * (SELECT count(DISTINCT talk_id) FROM tag_sets) / (a.talks * b.talks) AS lift
FROM counted a JOIN counted b ON a.talk_id = b.talk_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.talks, b.talks
HAVING count(*) >= 5
