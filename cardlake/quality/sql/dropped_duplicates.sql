WITH records AS (
    SELECT 'cards' AS entity, src_row, kept_src_row, accepted,
           [trim(value, ' ') FOR value IN
               [user_no::VARCHAR, card_index::VARCHAR, card_brand, r.card_type, r.card_number, expires, cvv, has_chip,
                cards_issued, credit_limit, acct_open_date, year_pin_last_changed, card_on_dark_web]] AS delivered
    FROM cleaned_card_records JOIN raw_cards r USING (src_row)
    WHERE ingest_date IS NULL
    UNION ALL
    SELECT 'users', src_row, kept_src_row, accepted,
           [trim(value, ' ') FOR value IN
               [person, current_age::VARCHAR, retirement_age, r.birth_year::VARCHAR, r.birth_month::VARCHAR, r.gender,
                address, r.city, r.state, r.zipcode, r.latitude, r.longitude, per_capita_income_zipcode,
                yearly_income_person, r.total_debt, r.fico_score::VARCHAR, r.num_credit_cards::VARCHAR]]
    FROM cleaned_user_records JOIN raw_users r USING (src_row)
    WHERE NOT is_next
)
SELECT loser.entity, loser.src_row, loser.kept_src_row,
       loser.delivered IS NOT DISTINCT FROM kept.delivered AS identical,
       loser.accepted AND NOT kept.accepted AS valid_record_lost
FROM records loser JOIN records kept ON kept.entity = loser.entity AND kept.src_row = loser.kept_src_row
WHERE loser.src_row <> loser.kept_src_row
