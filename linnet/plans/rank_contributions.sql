-- Per link target, the sum of rank(u) / length of u's links over every link occurrence.
WITH parts AS (SELECT string_split(line, '->') AS p FROM ranked_adjacency),
state AS (
    SELECT p[1] AS page, list_filter(string_split(p[2], ','), lambda x: x <> '') AS links, CAST(p[3] AS DOUBLE) AS rank
    FROM parts
    WHERE len(p) = 3 AND p[1] <> ''
      AND regexp_full_match(p[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT page, sum(share) AS contribution
FROM (SELECT unnest(links) AS page, rank / len(links) AS share FROM state WHERE len(links) > 0) occ
GROUP BY page
