-- The 100 most frequent tokens, ties by the token, numbered from 1.
WITH counts AS (
    SELECT word, count(*)::BIGINT AS count
    FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM corpus_lines) tokens
    WHERE word <> ''
    GROUP BY word
)
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position
FROM counts ORDER BY count DESC, word LIMIT 100
