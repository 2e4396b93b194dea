-- Uploads arriving more than 30 days after their registered match's kickoff.
SELECT e.export_id, e.match_ref, e.file_name,
       (epoch_us(e.uploaded_at) - epoch_us(m.kickoff_at)) / CAST(86400000000.0 AS DOUBLE) AS lag_days
FROM exports e JOIN matches m ON m.match_ref = e.match_ref
WHERE e.uploaded_at > m.kickoff_at + INTERVAL 30 DAY
