-- ID<TAB>ID,ID lines (every line not starting with Mapping) as id and link ids.
WITH adjacency AS (
    SELECT TRY_CAST(CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS BIGINT) AS id,
           list_transform(
               list_filter(string_split(CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END, ','), lambda x: x <> ''),
               lambda x: TRY_CAST(x AS BIGINT)) AS links
    FROM encoded_lines WHERE NOT starts_with(line, 'Mapping')
)
SELECT id, links FROM adjacency
