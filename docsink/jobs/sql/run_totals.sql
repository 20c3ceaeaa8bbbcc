SELECT
    run_id,
    index_name,
    count(task_no) AS n_reports,
    count(task_no) - count(inserted) AS n_without_count,
    CAST(coalesce(sum(inserted), 0) AS BIGINT) AS total_inserted
FROM load_runs
LEFT JOIN (SELECT DISTINCT run_id, task_no, inserted FROM task_reports) USING (run_id)
GROUP BY run_id, index_name
