-- Dump lines split at the first colon into page and html; lines without a colon are skipped.
SELECT line_id, substr(line, 1, strpos(line, ':') - 1) AS page, substr(line, strpos(line, ':') + 1) AS html
FROM dump_lines WHERE strpos(line, ':') > 0
