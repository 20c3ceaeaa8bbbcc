WITH judged AS (
    SELECT *, coalesce(NOT isfinite(score) OR strlen(comment_text) > 32766, false) AS is_unfit
    FROM purchases
)
SELECT
    task_id,
    count(*) AS n_rows,
    count(*) FILTER (NOT is_unfit AND NOT flg) AS resent,
    count(*) FILTER (is_unfit) AS rejected,
    count(*) FILTER (NOT is_unfit) AS inserted,
    NOT bool_or(is_unfit) AS task_ok
FROM judged
GROUP BY task_id
