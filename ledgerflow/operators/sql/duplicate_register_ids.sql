-- Transaction ids held by more than one typed register entry, with the number of distinct variants.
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
),
variants AS (
    SELECT transaction_id, account_name, datetime, provider_id, provider_name, operation_type, currency,
           amount, commission, commentary, count(*) AS n
    FROM typed
    WHERE transaction_id IS NOT NULL
    GROUP BY ALL
)
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS entries, CAST(count(*) AS BIGINT) AS variants
FROM variants
GROUP BY transaction_id
HAVING sum(n) > 1
