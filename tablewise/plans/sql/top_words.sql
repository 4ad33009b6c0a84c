-- The hundred most frequent tokens.
WITH c AS (SELECT word, count(*)::BIGINT AS count
           FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM corpus_lines)
           WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c
ORDER BY count DESC, word LIMIT 100
