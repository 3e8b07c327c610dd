-- Dump lines whose page name is non-empty and has no tilde.
SELECT line_id, page FROM (
    SELECT line_id, substr(line, 1, strpos(line, ':') - 1) AS page FROM dump_lines WHERE strpos(line, ':') > 0
) named
WHERE page <> '' AND strpos(page, '~') = 0
