-- Groups, uploads and first upload time per registered match.
SELECT m.match_ref, count(DISTINCT e.analyst) AS n_groups, count(e.export_id) AS n_uploads, min(e.uploaded_at) AS first_upload_at
FROM matches m LEFT JOIN exports e ON e.match_ref = m.match_ref
GROUP BY m.match_ref
