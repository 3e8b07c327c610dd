-- Mapping<TAB>Name:ID lines: the name runs up to the last colon, the id follows it.
SELECT TRY_CAST(regexp_extract(rest, '(?s)^(.*):([^:]*)$', 2) AS BIGINT) AS id,
       regexp_extract(rest, '(?s)^(.*):([^:]*)$', 1) AS name
FROM (SELECT substr(line, 9) AS rest FROM encoded_lines WHERE starts_with(line, 'Mapping' || chr(9))) m
WHERE strpos(rest, ':') > 0
