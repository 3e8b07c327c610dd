-- Lowest TMIN and highest TMAX of each station and day that has both.
WITH valid AS (
    SELECT station_id, strptime(obs_date, '%Y%m%d')::DATE AS obs_date, element,
           CAST(trim(value, ' ') AS INTEGER) AS value, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year, source_file
    FROM readings
    WHERE regexp_full_match(trim(value, ' '), '[+-]?[0-9]+')
      AND TRY_CAST(trim(value, ' ') AS INTEGER) IS NOT NULL
      AND regexp_full_match(obs_date, '[0-9]{8}')
      AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
),
temps AS (SELECT * FROM valid WHERE element IN ('TMIN', 'TMAX')),
days AS (
    SELECT station_id, obs_date, min(value) FILTER (WHERE element = 'TMIN') AS tmin, max(value) FILTER (WHERE element = 'TMAX') AS tmax
    FROM temps GROUP BY ALL
)
SELECT station_id, obs_date, tmin, tmax, tmax::BIGINT - tmin AS temp_range FROM days WHERE tmin IS NOT NULL AND tmax IS NOT NULL
