-- Player mentions of legacy exports loaded alone, with one separator for the whole load.
WITH legacy AS (
  SELECT export_id,
         CASE WHEN analyst IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE analyst END AS analyst,
         CASE WHEN match_ref IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE match_ref END AS match_ref,
         CASE WHEN phase IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE phase END AS phase,
         CASE WHEN lower(regexp_replace(CASE WHEN polarity IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE polarity END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('good', 'bom') THEN 'bom' ELSE 'mau' END AS polarity,
         CASE WHEN players_involved IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE players_involved END AS players_involved
  FROM legacy_moments
),
view_ AS (SELECT * FROM legacy WHERE analyst IS NOT NULL AND match_ref IS NOT NULL AND phase IS NOT NULL),
sep AS (SELECT CASE WHEN coalesce(bool_or(contains(players_involved, ';')), false) THEN ';' ELSE ',' END AS s FROM view_),
tokens AS (
  SELECT export_id, analyst, match_ref, polarity,
         regexp_replace(unnest(string_split(players_involved, (SELECT s FROM sep))), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS token
  FROM view_
)
SELECT * FROM (
  SELECT export_id, analyst, match_ref, polarity,
         CASE WHEN regexp_matches(token, '(?s)^#?([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN TRY_CAST(regexp_extract(token, '(?s)^#?([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 1) AS BIGINT) END AS player_num,
         CASE WHEN regexp_matches(token, '(?s)^#?([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN regexp_replace(regexp_extract(token, '(?s)^#?([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 2), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE token END AS player_name
  FROM tokens WHERE token <> ''
) WHERE player_name <> ''
