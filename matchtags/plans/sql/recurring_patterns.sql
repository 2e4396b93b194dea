-- Every combination of two to four of phase, zone, category and qualifier that half of the matches hold.
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) AS r
  FROM exports
),
corrected AS (
  SELECT l.* REPLACE (
    e.analyst AS analyst, e.match_ref AS match_ref,
    CASE WHEN m.match_ref IS NULL THEN l.adversario ELSE m.adversario END AS adversario,
    CASE WHEN m.match_ref IS NULL THEN l.competicao ELSE m.competicao END AS competicao,
    coalesce(m.resultado, l.resultado) AS resultado)
  FROM loaded l JOIN ranked e ON e.export_id = l.export_id AND e.r = 1 LEFT JOIN matches m ON m.match_ref = e.match_ref
),
reconciled AS (
  SELECT * REPLACE (match_ref || ' vs ' || adversario AS jogo_label) FROM corrected
),
numbered AS (
  SELECT match_ref, polarity, phase AS p, zone AS z,
         list_concat([NULL], list_distinct(list_filter(list_transform(string_split(coalesce(categories, ''), ';'), lambda t: regexp_replace(t, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda t: t <> ''))) AS cs,
         list_concat([NULL], list_distinct(list_filter(list_transform(string_split(coalesce(qualifiers, ''), ';'), lambda t: regexp_replace(t, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda t: t <> ''))) AS qs
  FROM reconciled
),
held AS (
  SELECT match_ref, polarity, CASE WHEN use_p THEN p END AS phase, CASE WHEN use_z THEN z END AS zone, category, qualifier
  FROM (SELECT *, unnest(qs) AS qualifier FROM (SELECT *, unnest(cs) AS category FROM numbered)),
       (VALUES (true), (false)) a(use_p), (VALUES (true), (false)) b(use_z)
  WHERE (p IS NOT NULL OR NOT use_p) AND (z IS NOT NULL OR NOT use_z)
)
SELECT phase, zone, category, qualifier, count(DISTINCT match_ref) AS n_matches, count(*) AS n_moments,
       count(*) FILTER (WHERE polarity = 'bom') AS bom, count(*) FILTER (WHERE polarity = 'bom') / count(*) * 100 AS pct_bom
FROM held
WHERE (phase IS NOT NULL)::INT + (zone IS NOT NULL)::INT + (category IS NOT NULL)::INT + (qualifier IS NOT NULL)::INT >= 2
GROUP BY phase, zone, category, qualifier
HAVING count(DISTINCT match_ref) >= 0.5 * (SELECT count(DISTINCT match_ref) FROM reconciled)
