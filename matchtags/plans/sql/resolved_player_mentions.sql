-- Every player mention of the corrected snapshot; a bare number gets the name most used with it in its match.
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
separators AS (
  SELECT export_id, CASE WHEN bool_or(contains(players_involved, ';')) THEN ';' ELSE ',' END AS sep FROM reconciled GROUP BY export_id
),
tokens AS (
  SELECT r.*, unnest(coalesce(string_split(players_involved_names, ';'), string_split(players_involved, sep))) AS cell
  FROM reconciled r JOIN separators USING (export_id)
),
parsed AS (
  SELECT export_id, analyst, match_ref, jogo_label, phase, zone, polarity,
         CASE WHEN regexp_matches(token, '(?s)^#?([0-9]{1,3})(?:[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]+(.*))?$') THEN CAST(regexp_extract(token, '(?s)^#?([0-9]{1,3})(?:[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]+(.*))?$', 1) AS BIGINT) END AS player_num,
         CASE WHEN regexp_matches(token, '(?s)^#?([0-9]{1,3})(?:[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]+(.*))?$') THEN regexp_extract(token, '(?s)^#?([0-9]{1,3})(?:[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]+(.*))?$', 2) ELSE token END AS player_name
  FROM (SELECT *, regexp_replace(cell, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS token FROM tokens) WHERE token <> ''
),
usual AS (
  SELECT match_ref, player_num, player_name FROM parsed WHERE player_num IS NOT NULL AND player_name <> ''
  GROUP BY match_ref, player_num, player_name
  QUALIFY row_number() OVER (PARTITION BY match_ref, player_num ORDER BY count(*) DESC, player_name) = 1
)
SELECT p.* REPLACE (CASE WHEN p.player_name <> '' THEN p.player_name ELSE coalesce(u.player_name, '#' || p.player_num) END AS player_name)
FROM parsed p LEFT JOIN usual u ON u.match_ref = p.match_ref AND u.player_num = p.player_num
