WITH tested AS (
    SELECT src_row, amount, transaction_datetime, unnest([
        {issue: 'parentheses', text: raw_amount, found: raw_amount LIKE '%(%'},
        {issue: 'decimal_comma', text: raw_amount, found: regexp_matches(raw_amount, ',[0-9]{1,2}($|[^0-9])')},
        {issue: 'rounded', text: raw_amount, found: regexp_matches(raw_amount, '\.[0-9]{3}')},
        {issue: 'pm_ignored', text: txn_time, found: txn_time ILIKE '%pm%' AND hour(transaction_datetime) < 12},
        {issue: 'time_defaulted', text: txn_time, found: NOT regexp_matches(txn_time, '^[\s\x0b]*[0-9]{1,2}:[0-9]{2}')}
    ], recursive := true)
    FROM cleaned_transactions
    WHERE accepted
)
SELECT DISTINCT src_row, issue, trim(text, ' ') AS raw_value, amount, transaction_datetime FROM tested WHERE found
