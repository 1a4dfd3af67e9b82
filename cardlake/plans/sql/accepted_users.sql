SELECT * EXCLUDE (is_next) FROM accepted_user_records WHERE NOT is_next
