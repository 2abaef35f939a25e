WITH profiles AS (
    SELECT only_old, user_id AS id, first_name, last_name, gender, level, at_time AS as_of
    FROM plays, (VALUES (true), (false)) AS scope (only_old)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND (NOT only_old OR file_day < DATE '2021-01-01')
    QUALIFY row_number() OVER (
        PARTITION BY only_old, user_id
        ORDER BY ts DESC, first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST, level NULLS LAST
    ) = 1
)
SELECT n.id, n.first_name, n.last_name, n.gender, n.level, n.as_of,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN [n.first_name, n.last_name, n.gender, n.level] IS DISTINCT FROM [o.first_name, o.last_name, o.gender,
                o.level]
                THEN 'updated'
            ELSE 'unchanged' END AS action
FROM profiles n LEFT JOIN profiles o ON o.id = n.id AND o.only_old
WHERE NOT n.only_old
