SELECT arg AS talk_id, count(*) AS lookups, (sum(count(*)) OVER ())::BIGINT AS all_lookups
FROM read_requests
WHERE route IN ('watch_next', 'talk_detail', 'talk_stats', 'rating_summary') AND arg <> ''
GROUP BY arg
QUALIFY lookups * 1000 >= all_lookups
