-- One multiply of the encoded link matrix with the uniform vector 1/V over the dictionary ids.
WITH adjacency AS (
    SELECT TRY_CAST(CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS BIGINT) AS id,
           list_transform(
               list_filter(string_split(CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END, ','), lambda x: x <> ''),
               lambda x: TRY_CAST(x AS BIGINT)) AS links
    FROM encoded_lines WHERE NOT starts_with(line, 'Mapping')
),
dictionary AS (
    SELECT TRY_CAST(regexp_extract(substr(line, 9), '(?s)^(.*):([^:]*)$', 2) AS BIGINT) AS id
    FROM encoded_lines WHERE starts_with(line, 'Mapping' || chr(9)) AND strpos(substr(line, 9), ':') > 0
),
matrix AS (
    SELECT row, col, count(*)::DOUBLE / max(deg) AS weight
    FROM (SELECT id AS col, unnest(links) AS row, len(links) AS deg FROM adjacency) occ
    GROUP BY row, col
),
vec AS (SELECT id, 1.0 / (SELECT count(*) FROM dictionary) AS x FROM dictionary)
SELECT matrix.row AS id, sum(matrix.weight * coalesce(vec.x, 0.0)) AS value
FROM matrix LEFT JOIN vec ON vec.id = matrix.col
GROUP BY matrix.row
