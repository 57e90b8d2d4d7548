SELECT tag, count(*) AS uses, count(*) OVER () AS unmapped_total
FROM talk_tags ANTI JOIN taxonomy USING (tag)
GROUP BY tag
