-- uses: search_talks
SELECT search_text, kind, searches, count(talk_id) AS hits
FROM search_texts JOIN search_talks USING (search_text, kind)
GROUP BY ALL
