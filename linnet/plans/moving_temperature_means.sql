-- Mean TMIN and TMAX of the 30 days that end with each day with a reading.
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
days AS (SELECT DISTINCT station_id, obs_date FROM temps)
SELECT d.station_id, d.obs_date,
       avg(t.value) FILTER (WHERE t.element = 'TMIN') AS mean_tmin,
       avg(t.value) FILTER (WHERE t.element = 'TMAX') AS mean_tmax
FROM days d JOIN temps t ON t.station_id = d.station_id AND t.obs_date BETWEEN d.obs_date - 29 AND d.obs_date
GROUP BY d.station_id, d.obs_date
