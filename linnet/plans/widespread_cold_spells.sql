-- Cold spells of each station and the number of other stations with one that overlaps.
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
days AS (SELECT station_id, obs_date, min(value) < 0 AS cold FROM temps WHERE element = 'TMIN' GROUP BY ALL),
runs AS (
    SELECT *, CASE WHEN cold AND NOT coalesce(lag(cold) OVER w AND obs_date - lag(obs_date) OVER w <= 7, FALSE) THEN 1 ELSE 0 END AS starts
    FROM days WINDOW w AS (PARTITION BY station_id ORDER BY obs_date)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY station_id ORDER BY obs_date) AS spell FROM runs),
spells AS (
    SELECT station_id, min(obs_date) AS first_day, max(obs_date) AS last_day, count(*) AS cold_days
    FROM numbered WHERE cold GROUP BY station_id, spell
)
SELECT s.station_id, s.first_day, s.last_day, s.cold_days, count(DISTINCT o.station_id) AS other_stations
FROM spells s LEFT JOIN spells o ON o.station_id <> s.station_id AND o.first_day <= s.last_day AND o.last_day >= s.first_day
GROUP BY s.station_id, s.first_day, s.last_day, s.cold_days
