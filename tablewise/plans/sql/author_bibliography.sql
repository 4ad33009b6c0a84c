WITH p AS (SELECT authorId, string_split(releaseDate, '/') AS d FROM books),
b AS (SELECT authorId, CASE WHEN len(d) = 3 THEN TRY_CAST(format('{}-{}-{}', CASE WHEN length(d[3]) = 4 THEN d[3]
  WHEN d[3] <= '26' THEN '20' || d[3] ELSE '19' || d[3] END, lpad(d[1], 2, '0'), lpad(d[2], 2, '0')) AS DATE) END AS released FROM p),
w AS (SELECT authorId, count(*) AS books, min(released) AS first_release, max(released) AS last_release FROM b GROUP BY authorId)
SELECT coalesce(a.id, w.authorId) AS id, a.id IS NOT NULL AS in_authors, a.lname || ', ' || a.fname AS name,
  coalesce(w.books, 0) AS books, first_release, last_release
FROM authors a FULL JOIN w ON a.id = w.authorId
