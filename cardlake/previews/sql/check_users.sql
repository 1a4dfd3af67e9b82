SELECT src_row, user_id, dq_errors FROM surviving_users
