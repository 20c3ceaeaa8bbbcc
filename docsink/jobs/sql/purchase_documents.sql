-- The purchases, each with its document under the default options and that document's size.
WITH digits AS (
    SELECT
        *,
        CAST(abs(score) AS VARCHAR) AS shortest,
        trim(replace(split_part(shortest, 'e', 1), '.', ''), '0') AS significant
    FROM purchases
),
spelt AS (
    SELECT
        * EXCLUDE (shortest, significant),
        strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%g+0000') AS event_time_text,
        strftime(timezone('UTC', purchase), '%Y-%m-%dT%H:%M:%S.%g+0000') AS purchase_text,
        CASE
            WHEN isnan(score) THEN '"NaN"'
            WHEN isinf(score) THEN if(score > 0, '"Infinity"', '"-Infinity"')
            WHEN score = 0 OR (abs(score) >= 0.001 AND abs(score) < 1e7) THEN CAST(score AS VARCHAR)
            ELSE if(score < 0, '-', '') || significant[1] || '.'
                || coalesce(nullif(significant[2:], ''), '0') || 'E'
                || CASE
                    WHEN contains(shortest, 'e') THEN CAST(split_part(shortest, 'e', 2) AS INTEGER)
                    WHEN abs(score) >= 1 THEN strpos(shortest, '.') - 2
                    ELSE length(significant) - length(shortest) + 1
                END
        END AS score_text
    FROM digits
)
SELECT
    *,
    '{' || concat_ws(
        ',',
        '"id":' || id,
        '"account":' || account,
        '"event_time":"' || event_time_text || '"',
        '"purchase":"' || purchase_text || '"',
        '"flg":' || flg,
        '"score":' || score_text,
        '"comment_text":' || to_json(comment_text)
    ) || '}' AS doc,
    strlen(doc) AS doc_bytes
FROM spelt
