-- uses: vote_request_validation, assignment_request_validation, watch_next_requests
WITH outcomes AS (
    SELECT received_at, route, status FROM write_requests JOIN vote_request_validation USING (seq)
    UNION ALL SELECT received_at, route, status FROM write_requests JOIN assignment_request_validation USING (seq)
    UNION ALL SELECT received_at, route, status FROM read_requests JOIN watch_next_requests USING (seq)
),
counted AS (
    SELECT coalesce(timezone('UTC', received_at)::DATE::TEXT, 'unknown') AS request_day, route, status,
           count(*) AS requests
    FROM outcomes GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY request_day, route) AS share FROM counted
