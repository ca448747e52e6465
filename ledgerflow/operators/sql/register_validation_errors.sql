-- Every failed field check of the raw register, one message per row and field.
WITH r AS (
    SELECT *, coalesce(provider_name, 'nan') AS labelled_provider FROM register_entries
),
checks AS (
    SELECT row_no, 'account_name' AS field, account_name AS value, coalesce(length(account_name) > 0, false) AS ok FROM r
    UNION ALL
    SELECT row_no, 'datetime', datetime,
        coalesce(regexp_full_match(datetime, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})')
            AND CAST(regexp_extract(datetime, '([0-9]{1,2})$', 1) AS INTEGER) < 60
            AND try(make_timestamp(
                CAST(regexp_extract(datetime, '^([0-9]{4})', 1) AS BIGINT),
                CAST(regexp_extract(datetime, '^[0-9]{4}-([0-9]{1,2})', 1) AS BIGINT),
                CAST(regexp_extract(datetime, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1) AS BIGINT),
                CAST(regexp_extract(datetime, ' ([0-9]{1,2}):', 1) AS BIGINT),
                CAST(regexp_extract(datetime, ':([0-9]{1,2}):', 1) AS BIGINT),
                CAST(regexp_extract(datetime, '([0-9]{1,2})$', 1) AS DOUBLE))) IS NOT NULL, false)
    FROM r
    UNION ALL
    SELECT row_no, 'transaction_id', transaction_id, coalesce(length(transaction_id) > 0, false) FROM r
    UNION ALL
    SELECT row_no, 'provider_name', labelled_provider, labelled_provider IS NOT NULL FROM r
    UNION ALL
    SELECT row_no, 'currency', currency, coalesce(currency IN (SELECT code FROM currency_codes), false) FROM r
    UNION ALL
    SELECT row_no, 'provider_id', provider_id,
        provider_id IS NULL OR coalesce(regexp_full_match(provider_id, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*'), false) FROM r
    UNION ALL
    SELECT row_no, 'operation_type', operation_type, coalesce(operation_type IN ('income', 'outcome'), false) FROM r
    UNION ALL
    SELECT row_no, 'amount', amount,
        amount IS NULL OR coalesce(regexp_full_match(amount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*'), false) FROM r
    UNION ALL
    SELECT row_no, 'commission', commission,
        commission IS NULL OR coalesce(regexp_full_match(commission, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*'), false) FROM r
    UNION ALL
    SELECT row_no, 'commentary', commentary, commentary IS NOT NULL FROM r
)
SELECT
    'Register Validation' AS label,
    CAST(row_no AS VARCHAR) AS row_key,
    field,
    value,
    'Register Validation Row ' || CAST(row_no AS VARCHAR) || ': Invalid ' || field || ' '
        || '''' || coalesce(value, 'null') || '''' AS message
FROM checks
WHERE NOT ok
