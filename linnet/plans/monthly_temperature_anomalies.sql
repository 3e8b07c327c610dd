-- Monthly means and their distance from the mean of that calendar month over all years.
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
months AS (
    SELECT station_id, year, month(obs_date)::INTEGER AS month,
           avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin, avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
    FROM temps GROUP BY ALL
),
normals AS (
    SELECT station_id, month(obs_date)::INTEGER AS month,
           avg(value) FILTER (WHERE element = 'TMIN') AS tmin, avg(value) FILTER (WHERE element = 'TMAX') AS tmax
    FROM temps GROUP BY ALL
)
SELECT station_id, year, month, mean_tmin, mean_tmax, mean_tmin - tmin AS tmin_anomaly, mean_tmax - tmax AS tmax_anomaly
FROM months JOIN normals USING (station_id, month)
