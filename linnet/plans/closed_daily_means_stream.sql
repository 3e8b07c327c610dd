-- Daily means without rows over 365 days older than the latest date of all earlier files.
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
files AS (SELECT source_file, max(obs_date) AS latest FROM temps GROUP BY source_file),
limits AS (
    SELECT source_file, max(latest) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 365 AS since FROM files
)
SELECT obs_date, count(*) AS readings,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin, avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM temps JOIN limits USING (source_file)
WHERE since IS NULL OR obs_date >= since
GROUP BY obs_date
