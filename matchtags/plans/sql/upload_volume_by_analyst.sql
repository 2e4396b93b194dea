-- Uploads, matches, delivered rows and revised uploads per uploading group.
, stats AS (SELECT export_id, count(*) AS n_rows FROM loaded GROUP BY export_id)
SELECT e.analyst, count(*) AS n_uploads, count(DISTINCT e.match_ref) AS n_matches,
       CAST(coalesce(sum(s.n_rows), 0) AS BIGINT) AS n_rows, count(*) FILTER (WHERE e.revision > 1) AS n_revised
FROM exports e LEFT JOIN stats s ON s.export_id = e.export_id
GROUP BY e.analyst
