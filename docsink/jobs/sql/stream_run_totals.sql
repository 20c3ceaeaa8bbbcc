SELECT
    run_id,
    count(*) AS n_reports,
    CAST(coalesce(sum(inserted), 0) AS BIGINT) AS total_inserted,
    timezone('UTC', max(finished_at)) AS last_finished_at
FROM (SELECT DISTINCT * FROM task_reports)
GROUP BY run_id
