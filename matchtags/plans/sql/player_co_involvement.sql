-- Moments shared by each pair of players, and how many of them were good.
, rows_ AS (SELECT row_number() OVER () AS rid, players_involved_names, polarity FROM default_view),
toks AS (
  SELECT rid, polarity, regexp_replace(unnest(string_split(players_involved_names, ';')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS token
  FROM rows_
),
names AS (
  SELECT DISTINCT rid, polarity, player_name FROM (
    SELECT rid, polarity,
           CASE WHEN regexp_matches(token, '(?s)^#?([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN regexp_replace(regexp_extract(token, '(?s)^#?([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 2), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE token END AS player_name
    FROM toks WHERE token <> ''
  ) WHERE player_name <> ''
)
SELECT a.player_name AS player_a, b.player_name AS player_b, count(*) AS n_moments, count(*) FILTER (WHERE a.polarity = 'bom') AS n_bom
FROM names a JOIN names b ON a.rid = b.rid AND a.player_name < b.player_name
GROUP BY ALL
