-- Per uploading group, the delay from each file's last tagged clip to its first upload.
, last_tag AS (SELECT export_id, max(tagged_at) AS last_tag FROM moments GROUP BY export_id),
first_uploads AS (
  SELECT * FROM exports
  QUALIFY row_number() OVER (PARTITION BY analyst, match_ref, coalesce(file_name, CAST(export_id AS VARCHAR)) ORDER BY uploaded_at, export_id) = 1
),
u AS (
  SELECT e.analyst, (epoch_us(e.uploaded_at) - epoch_us(l.last_tag)) / CAST(3600000000.0 AS DOUBLE) AS hours
  FROM first_uploads e JOIN last_tag l ON l.export_id = e.export_id
)
SELECT analyst, count(*) AS n_uploads, avg(hours) AS avg_delay_hours, max(hours) AS max_delay_hours,
       count(*) FILTER (WHERE hours > CAST(168.0 AS DOUBLE)) AS n_late
FROM u GROUP BY analyst
