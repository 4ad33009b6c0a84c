WITH t AS (SELECT file_name, line_no, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM corpus_lines),
h AS (SELECT word, file_name, count(*) AS occurrences, min(line_no) AS first_line FROM t WHERE word <> '' GROUP BY ALL)
SELECT *, occurrences * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM h
