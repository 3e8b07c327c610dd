-- Readings rows that fail validation, unchanged, with the reason ('value' first, else 'date').
SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, source_file, CASE WHEN NOT ok_value THEN 'value' ELSE 'date' END AS reason
FROM (
    SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, source_file,
           coalesce(regexp_full_match(trim(value, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(value, ' ') AS INTEGER) IS NOT NULL, false) AS ok_value,
           coalesce(regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL, false) AS ok_date
    FROM readings
) checked
WHERE NOT (ok_value AND ok_date)
