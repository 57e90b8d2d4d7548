-- uses: rating_summary
SELECT * FROM rating_summary WHERE total_votes > 0
