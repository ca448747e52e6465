-- Client payouts against the company's own payout rate per currency.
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
rates AS (
    SELECT DISTINCT t.currency, t.payout_price
    FROM tariffs t JOIN providers p ON t.bank = p.provider_name AND p.kind = 'company'
)
SELECT
    typed.row_no,
    typed.currency,
    typed.amount,
    typed.commission,
    rates.payout_price,
    CAST(typed.commission - typed.amount * rates.payout_price AS DECIMAL(38, 10)) AS commission_variance,
    coalesce(abs(typed.commission - typed.amount * rates.payout_price) <= 0.005, false) AS is_within_tolerance
FROM typed LEFT JOIN rates ON typed.currency = rates.currency
WHERE typed.operation_type = 'outcome' AND typed.provider_name = 'nan'
