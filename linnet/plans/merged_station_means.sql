-- Station sums and counts over all files with the exact means.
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
sums AS (
    SELECT station_id,
           sum(CASE WHEN element = 'TMIN' THEN value ELSE 0 END)::BIGINT AS tmin_sum,
       count(*) FILTER (WHERE element = 'TMIN')::BIGINT AS tmin_count,
       sum(CASE WHEN element = 'TMAX' THEN value ELSE 0 END)::BIGINT AS tmax_sum,
       count(*) FILTER (WHERE element = 'TMAX')::BIGINT AS tmax_count
    FROM temps GROUP BY station_id
)
SELECT station_id, tmin_sum, tmin_count, tmax_sum, tmax_count,
       CASE WHEN tmin_count > 0 THEN tmin_sum::DOUBLE / tmin_count END AS mean_tmin,
       CASE WHEN tmax_count > 0 THEN tmax_sum::DOUBLE / tmax_count END AS mean_tmax
FROM sums
