-- Views that the SQL definitions of the queries share, in DuckDB's dialect.
WITH log AS (
    SELECT *, make_timestamp(ts * 1000000) AS at_time, DATE '1970-01-01' + (ts // 86400)::INT AS day
    FROM listen_log
), plays AS (
    SELECT *, trunc(length)::BIGINT AS seconds,
           ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
               AND coalesce(length(location), 0) <= 255 AS admitted
    FROM log WHERE page = 'NextSong'
), songs AS (
    SELECT DISTINCT song_id AS id, title, artist_id, year, trunc(duration)::DECIMAL(18, 0) AS duration
    FROM song_catalog
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND year IS NOT NULL
      AND duration IS NOT NULL
), artists AS (
    SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location,
           trunc(artist_latitude)::DECIMAL(18, 0) AS latitude, trunc(artist_longitude)::DECIMAL(18, 0) AS longitude
    FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
), last_events AS (
    SELECT * FROM log WHERE user_id IS NOT NULL QUALIFY ts = max(ts) OVER (PARTITION BY user_id)
), users AS (
    SELECT DISTINCT user_id AS id, first_name, last_name, gender, level FROM last_events WHERE page = 'NextSong'
), instants AS (
    SELECT DISTINCT at_time AS start_time FROM plays WHERE ts IS NOT NULL
), facts AS (
    SELECT p.*, p.at_time AS start_time, s.id AS song_id, s.artist_id, s.title, s.year
    FROM plays p LEFT JOIN songs s ON s.title = p.song AND s.duration = p.seconds
    WHERE p.admitted

-- Raw records: one cell per record and staging column, then a verdict per record.
), raw_records AS (
    SELECT 'stg_events' AS table_name, file_path, line_no, line AS record FROM log_lines
    UNION ALL
    SELECT 'stg_songs', file_path, 1, body FROM song_files
), raw_objects AS (
    SELECT * FROM raw_records WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END
), staging_columns AS (
    SELECT 'stg_events' AS table_name, column_no, name, width, most, regexp_extract(json_path, '''(.*)''', 1) AS key
    FROM (VALUES
        (1, 'artist', 255, NULL), (2, 'auth', 255, NULL), (3, 'first_name', 255, NULL), (4, 'gender', 1, NULL),
        (5, 'item_in_session', NULL, 2147483647), (6, 'last_name', 255, NULL), (7, 'length', NULL, 999999999999999999),
        (8, 'level', 20, NULL), (9, 'location', 512, NULL), (10, 'method', 10, NULL), (11, 'page', 255, NULL),
        (12, 'registration', NULL, 9223372036854775807), (13, 'session_id', NULL, 9223372036854775807),
        (14, 'song', 255, NULL), (15, 'status', NULL, 2147483647), (16, 'ts', NULL, 253402300799),
        (17, 'user_agent', NULL, NULL), (18, 'user_id', NULL, 9223372036854775807)
    ) AS c (column_no, name, width, most) JOIN log_paths USING (column_no)
    UNION ALL
    SELECT 'stg_songs', *, name FROM (VALUES
        (1, 'num_songs', NULL, 2147483647), (2, 'artist_id', 255, NULL),
        (3, 'artist_latitude', NULL, 999999999999999999),
        (4, 'artist_longitude', NULL, 999999999999999999), (5, 'artist_location', 512, NULL),
        (6, 'artist_name', 1024, NULL),
        (7, 'song_id', 255, NULL), (8, 'title', 1024, NULL), (9, 'duration', NULL, 999999999999999999),
        (10, 'year', NULL, 2147483647)
    ) AS c (column_no, name, width, most)
), cells AS (
    SELECT * EXCLUDE (record), json_extract_string(record, '/' || key) AS text,
           CASE WHEN most IS NOT NULL THEN trunc(try_cast(text AS DECIMAL(38, 12)))::HUGEINT END AS number,
           most IS NOT NULL AND text <> ''
               AND NOT coalesce(number BETWEEN CASE name WHEN 'ts' THEN 0 ELSE -most - 1 END AND most,
                   false) AS is_bad_number
    FROM raw_objects JOIN staging_columns USING (table_name)
), judged_objects AS (
    SELECT table_name, file_path, line_no,
           arg_min(name, column_no) FILTER (is_bad_number) AS bad_number,
           arg_min(name, column_no) FILTER (length(text) > width) AS too_long,
           list(CASE WHEN most IS NULL THEN text ELSE number::VARCHAR END ORDER BY column_no) AS v
    FROM cells GROUP BY ALL
), verdicts AS (
    SELECT table_name, file_path, line_no, v, coalesce(bad_number, too_long) AS column_name,
           CASE WHEN table_name = 'stg_events' AND regexp_full_match(record, '\s*') THEN 'blank'
                WHEN v IS NULL THEN 'malformed'
                WHEN bad_number IS NOT NULL THEN 'bad_number'
                WHEN too_long IS NOT NULL THEN 'too_long'
                ELSE 'loaded' END AS outcome
    FROM raw_records LEFT JOIN judged_objects USING (table_name, file_path, line_no)
), loaded_events AS MATERIALIZED (
    SELECT v[1] AS artist, v[2] AS auth, v[3] AS first_name, v[4] AS gender, v[5]::INT AS item_in_session,
           v[6] AS last_name, v[7]::DECIMAL(18, 0) AS length, v[8] AS level, v[9] AS location, v[10] AS method,
           v[11] AS page, v[12]::BIGINT AS registration, v[13]::BIGINT AS session_id, v[14] AS song,
           v[15]::INT AS status, v[16]::BIGINT AS ts, v[17] AS user_agent, v[18]::BIGINT AS user_id
    FROM verdicts WHERE table_name = 'stg_events' AND outcome = 'loaded'
), loaded_songs AS MATERIALIZED (
    SELECT v[1]::INT AS num_songs, v[2] AS artist_id, v[3]::DECIMAL(18, 0) AS artist_latitude,
           v[4]::DECIMAL(18, 0) AS artist_longitude, v[5] AS artist_location, v[6] AS artist_name, v[7] AS song_id,
           v[8] AS title, v[9]::DECIMAL(18, 0) AS duration, v[10]::INT AS year
    FROM verdicts WHERE table_name = 'stg_songs' AND outcome = 'loaded'
)
