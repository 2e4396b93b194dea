-- File names uploaded more than once.
SELECT file_name, count(*) AS n_uploads, min(export_id) AS first_export_id, max(export_id) AS last_export_id
FROM exports GROUP BY file_name HAVING count(*) > 1
