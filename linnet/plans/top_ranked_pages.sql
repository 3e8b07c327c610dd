-- The 100 highest-ranked pages of the saved state, ties by page, numbered from 1.
WITH parts AS (SELECT string_split(line, '->') AS p FROM ranked_adjacency),
state AS (
    SELECT p[1] AS page, list_filter(string_split(p[2], ','), lambda x: x <> '') AS links, CAST(p[3] AS DOUBLE) AS rank
    FROM parts
    WHERE len(p) = 3 AND p[1] <> ''
      AND regexp_full_match(p[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT page, rank, CAST(row_number() OVER (ORDER BY rank DESC, page) AS INTEGER) AS position
FROM state ORDER BY rank DESC, page LIMIT 100
