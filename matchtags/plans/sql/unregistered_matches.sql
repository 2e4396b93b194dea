-- Match codes of loaded rows missing from the match register.
SELECT match_ref, count(*) AS n_rows, count(DISTINCT export_id) AS n_exports
FROM loaded WHERE match_ref IS NOT NULL AND match_ref NOT IN (SELECT match_ref FROM matches)
GROUP BY match_ref
