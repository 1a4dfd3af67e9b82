SELECT src_row, user_id, card_id, card_number, created_at, dq_errors FROM surviving_cards WHERE NOT accepted
