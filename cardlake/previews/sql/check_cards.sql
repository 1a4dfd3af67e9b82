SELECT src_row, user_id, card_id, dq_errors FROM surviving_cards
