-- Sums and counts of TMIN and TMAX at four levels.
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
dated AS (SELECT *, month(obs_date)::INTEGER AS month FROM temps)
SELECT CASE WHEN grouping(station_id) = 1 THEN 'all' WHEN grouping(year) = 1 THEN 'station' WHEN grouping(month) = 1 THEN 'year' ELSE 'month' END AS level,
       station_id, year, month,
       coalesce(sum(value) FILTER (WHERE element = 'TMIN'), 0)::BIGINT AS tmin_sum, count(*) FILTER (WHERE element = 'TMIN') AS tmin_count,
       coalesce(sum(value) FILTER (WHERE element = 'TMAX'), 0)::BIGINT AS tmax_sum, count(*) FILTER (WHERE element = 'TMAX') AS tmax_count
FROM dated GROUP BY GROUPING SETS ((station_id, year, month), (station_id, year), (station_id), ())
HAVING count(*) > 0
