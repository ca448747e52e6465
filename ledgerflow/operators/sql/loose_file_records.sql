-- CSV records of loose statement files: lines joined while a double-quoted field is open.
WITH cleaned AS (
    SELECT
        file_id,
        member_name,
        line_no,
        regexp_replace(
            CASE WHEN line_no = 1 AND starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END,
            '\r$', '') AS t
    FROM statement_lines
),
quoted AS (
    SELECT *,
        coalesce(sum(length(t) - length(replace(t, '"', ''))) OVER (
            PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
    FROM cleaned
),
numbered AS (
    SELECT *,
        sum(CASE WHEN quotes_before % 2 = 0 THEN 1 ELSE 0 END) OVER (
            PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS record_no
    FROM quoted
)
SELECT
    file_id,
    any_value(member_name) AS member_name,
    CAST(record_no AS INTEGER) AS record_no,
    CAST(min(line_no) AS INTEGER) AS first_line_no,
    string_agg(t, chr(10) ORDER BY line_no) AS text
FROM numbered
GROUP BY file_id, record_no
