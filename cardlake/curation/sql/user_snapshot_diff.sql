WITH cells AS (
    SELECT is_next::BOOLEAN AS is_next, user_id::BIGINT AS user_id, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accepted_user_records)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_next, user_id))))
), compared AS (
    SELECT user_id, column_name, bool_or(NOT is_next) AS in_old, bool_or(is_next) AS in_new,
           min(value) FILTER (NOT is_next) IS DISTINCT FROM min(value) FILTER (is_next) AS differs
    FROM cells
    GROUP BY ALL
)
SELECT user_id, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change_type,
       coalesce(list(column_name ORDER BY column_name) FILTER (in_old AND in_new), []) AS changed_columns
FROM compared
WHERE differs
GROUP BY user_id, change_type
