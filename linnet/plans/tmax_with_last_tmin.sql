-- Each TMAX reading with the lowest TMIN of the last earlier day that has one.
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
minima AS (SELECT station_id, obs_date AS tmin_date, min(value) AS tmin FROM temps WHERE element = 'TMIN' GROUP BY ALL),
maxima AS (SELECT station_id, obs_date, value AS tmax, obs_date - 1 AS day_before FROM temps WHERE element = 'TMAX')
SELECT x.station_id, x.obs_date, x.tmax, n.tmin_date, n.tmin
FROM maxima x ASOF LEFT JOIN minima n ON x.station_id = n.station_id AND x.day_before >= n.tmin_date
