-- Register entries whose account name does not end in '_' followed by their currency.
WITH typed AS (
    SELECT
        row_no,
        account_name,
        CASE
            WHEN regexp_full_match(datetime, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})')
                AND CAST(regexp_extract(datetime, '([0-9]{1,2})$', 1) AS INTEGER) < 60
            THEN try(make_timestamp(
                CAST(regexp_extract(datetime, '^([0-9]{4})', 1) AS BIGINT),
                CAST(regexp_extract(datetime, '^[0-9]{4}-([0-9]{1,2})', 1) AS BIGINT),
                CAST(regexp_extract(datetime, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1) AS BIGINT),
                CAST(regexp_extract(datetime, ' ([0-9]{1,2}):', 1) AS BIGINT),
                CAST(regexp_extract(datetime, ':([0-9]{1,2}):', 1) AS BIGINT),
                CAST(regexp_extract(datetime, '([0-9]{1,2})$', 1) AS DOUBLE)))
        END AS datetime,
        transaction_id,
        provider_id,
        coalesce(provider_name, 'nan') AS provider_name,
        operation_type,
        currency,
        CASE WHEN regexp_full_match(amount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
            THEN try_cast(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 4)) END AS amount,
        CASE WHEN regexp_full_match(commission, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
            THEN try_cast(regexp_replace(commission, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 4)) END AS commission,
        commentary
    FROM register_entries
)
SELECT row_no, account_name, currency
FROM typed
WHERE account_name IS NOT NULL AND currency IS NOT NULL AND NOT suffix(account_name, '_' || currency)
