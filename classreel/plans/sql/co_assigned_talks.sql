-- uses: class_videos
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY video_id) AS video_classes FROM class_videos),
pairs AS (
    SELECT a.video_id, b.video_id AS other_id, a.video_classes, count(*) AS shared_classes
    FROM counted a JOIN counted b ON a.class_id = b.class_id AND a.video_id <> b.video_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY shared_classes DESC, other_id)::INT AS rank,
       other_id, shared_classes, video_classes
FROM pairs
QUALIFY rank <= 6
