WITH cells AS (
    SELECT column_name, value FROM raw_transactions UNPIVOT (value FOR column_name IN (use_chip, is_fraud_))
    UNION ALL
    SELECT column_name, value FROM raw_cards UNPIVOT (value FOR column_name IN (has_chip, card_on_dark_web, card_type))
    UNION ALL
    SELECT 'gender', gender FROM raw_users
)
SELECT column_name, lower(trim(value, ' ')) AS raw_label, count(*) AS row_count
FROM cells
WHERE raw_label <> '' AND NOT CASE column_name
    WHEN 'use_chip' THEN regexp_matches(raw_label, '(^|[^\pL\p{Nd}_])(swipe|swiped|magstripe|mag|msr|chip|emv|insert'
                                        || '|online|ecom|keyed|notchip|not_chip|card not present)($|[^\pL\p{Nd}_])')
    WHEN 'is_fraud_' THEN raw_label IN ('1', 'true', 'y', 'yes', 't', '0', 'false', 'n', 'no', 'f')
    WHEN 'card_type' THEN regexp_matches(raw_label, '^(cred|deb|pre)')
    WHEN 'gender' THEN raw_label IN ('f', 'female', 'w', 'woman', 'm', 'male', 'man')
    ELSE raw_label IN ('y', 'yes', 'true', '1', 'n', 'no', 'false', '0') END
GROUP BY ALL
