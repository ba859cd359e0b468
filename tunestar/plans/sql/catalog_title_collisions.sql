-- Titles held by two or more distinct songs.
SELECT title, count(DISTINCT song_id) AS songs, count(*) AS records, list_sort(list_distinct(list(song_id))) AS song_ids
FROM song_catalog WHERE title IS NOT NULL AND NOT regexp_matches(title, '^\s*$')
GROUP BY title HAVING count(DISTINCT song_id) >= 2
