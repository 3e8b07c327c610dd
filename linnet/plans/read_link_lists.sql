-- page->T1~T2 lines as page and link list; lines without '->' or with an empty page are skipped.
SELECT substr(line, 1, strpos(line, '->') - 1) AS page,
       list_filter(string_split(substr(line, strpos(line, '->') + 2), '~'), lambda x: x <> '') AS links
FROM link_lists
WHERE strpos(line, '->') > 1
