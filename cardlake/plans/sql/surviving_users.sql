SELECT * FROM cleaned_user_records WHERE NOT is_next AND src_row = kept_src_row
