-- uses: class_videos, ranked_candidates
WITH own AS (
    SELECT class_id, video_id FROM class_videos
    UNION SELECT class_id, id FROM classrooms, unnest(assigned_talks) listed(id) WHERE id <> ''
),
offers AS (
    SELECT class_id, id AS talk_id, count(*) AS sources, min(rank) AS best_rank
    FROM own JOIN ranked_candidates ON source_id = video_id WHERE rank <= 6 GROUP BY ALL
)
SELECT class_id, row_number() OVER (PARTITION BY class_id ORDER BY sources DESC, best_rank, talk_id)::INT AS rank,
       talk_id, sources, best_rank
FROM offers ANTI JOIN own ON own.class_id = offers.class_id AND video_id = talk_id
QUALIFY rank <= 6
