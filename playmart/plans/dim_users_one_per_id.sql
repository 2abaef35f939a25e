SELECT user_id AS id, first_name, last_name, gender, level
FROM plays
WHERE user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC, first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST,
    level NULLS LAST
) = 1
