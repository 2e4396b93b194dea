-- One validation row per upload: rows, unparsable values, unknown polarities, gaps and repeats.
, per_content AS (
  SELECT export_id, count(*) AS copies, bool_or(bad_minute) AS bad_minute, bool_or(bad_duration) AS bad_duration,
         bool_or(unknown_polarity) AS unknown_polarity, bool_or(missing_required) AS missing_required
  FROM checked
  GROUP BY export_id, tagged_at, analyst, match_ref, adversario, competicao, resultado, half, minute, duration_sec,
           polarity, phase, zone, categories, qualifiers, players_involved_names, players_involved, priority, description
),
per_upload AS (
  SELECT export_id, sum(copies) AS n_rows,
         sum(CASE WHEN bad_minute THEN copies ELSE 0 END) AS n_bad_minute,
         sum(CASE WHEN bad_duration THEN copies ELSE 0 END) AS n_bad_duration,
         sum(CASE WHEN unknown_polarity THEN copies ELSE 0 END) AS n_unknown_polarity,
         sum(CASE WHEN missing_required THEN copies ELSE 0 END) AS n_missing_required,
         sum(copies) - count(*) AS n_repeated
  FROM per_content GROUP BY export_id
)
SELECT e.export_id, e.file_name,
       CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(n_bad_minute, 0) AS BIGINT) AS n_bad_minute,
       CAST(coalesce(n_bad_duration, 0) AS BIGINT) AS n_bad_duration,
       CAST(coalesce(n_unknown_polarity, 0) AS BIGINT) AS n_unknown_polarity,
       CAST(coalesce(n_missing_required, 0) AS BIGINT) AS n_missing_required,
       CAST(coalesce(n_repeated, 0) AS BIGINT) AS n_repeated,
       list_has_all(string_split(e.header_line, ','), ['analyst', 'match_ref', 'minute', 'half', 'duration_sec', 'polarity', 'phase', 'zone', 'categories', 'qualifiers', 'priority'])
         AND (list_contains(string_split(e.header_line, ','), 'players_involved_names') OR list_contains(string_split(e.header_line, ','), 'players_involved')) AS header_ok
FROM exports e LEFT JOIN per_upload p ON p.export_id = e.export_id
