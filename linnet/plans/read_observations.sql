-- Valid readings rows, typed: value a 32-bit integer, obs_date a real yyyyMMdd date.
WITH valid AS (
    SELECT station_id, strptime(obs_date, '%Y%m%d')::DATE AS obs_date, element,
           CAST(trim(value, ' ') AS INTEGER) AS value, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year, source_file
    FROM readings
    WHERE regexp_full_match(trim(value, ' '), '[+-]?[0-9]+')
      AND TRY_CAST(trim(value, ' ') AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}')
      AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
)
SELECT station_id, obs_date, element, value, year, source_file FROM valid
