-- Count of every token: maximal runs of characters other than space, tab, newline, CR and form feed.
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM corpus_lines) tokens
WHERE word <> ''
GROUP BY word
