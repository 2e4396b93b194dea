-- Loading rules shared by the reference SQL of every report (DuckDB dialect).
-- raw_exports: both export formats aligned by column name, the null rule applied
-- to every text cell. loaded: numbers parsed from trimmed finite decimals,
-- polarity recoded to bom/mau, and the match label added. checked: raw rows with
-- their validation issues as flags.
WITH aligned AS (
  SELECT export_id, tagged_at AS tagged_at, analyst, match_ref, adversario, competicao, resultado, half, minute, duration_sec, polarity, phase, zone, categories, qualifiers, players_involved_names, CAST(NULL AS VARCHAR) AS players_involved, priority, description
  FROM moments
  UNION ALL
  SELECT export_id, CAST(NULL AS TIMESTAMPTZ) AS tagged_at, analyst, match_ref, CAST(NULL AS VARCHAR) AS adversario, CAST(NULL AS VARCHAR) AS competicao, CAST(NULL AS VARCHAR) AS resultado, half, minute, duration_sec, polarity, phase, zone, categories, qualifiers, CAST(NULL AS VARCHAR) AS players_involved_names, players_involved, priority, CAST(NULL AS VARCHAR) AS description
  FROM legacy_moments
),
raw_exports AS (
  SELECT export_id,
         tagged_at,
         CASE WHEN analyst IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE analyst END AS analyst,
         CASE WHEN match_ref IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE match_ref END AS match_ref,
         CASE WHEN adversario IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE adversario END AS adversario,
         CASE WHEN competicao IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE competicao END AS competicao,
         CASE WHEN resultado IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE resultado END AS resultado,
         CASE WHEN half IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE half END AS half,
         CASE WHEN minute IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE minute END AS minute,
         CASE WHEN duration_sec IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE duration_sec END AS duration_sec,
         CASE WHEN polarity IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE polarity END AS polarity,
         CASE WHEN phase IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE phase END AS phase,
         CASE WHEN zone IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE zone END AS zone,
         CASE WHEN categories IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE categories END AS categories,
         CASE WHEN qualifiers IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE qualifiers END AS qualifiers,
         CASE WHEN players_involved_names IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE players_involved_names END AS players_involved_names,
         CASE WHEN players_involved IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE players_involved END AS players_involved,
         CASE WHEN priority IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE priority END AS priority,
         CASE WHEN description IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') THEN NULL ELSE description END AS description
  FROM aligned
),
loaded AS (
  SELECT export_id,
         tagged_at,
         analyst,
         match_ref,
         adversario,
         competicao,
         resultado,
         CASE WHEN regexp_full_match(regexp_replace(half, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(half, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(half, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS half,
         CASE WHEN regexp_full_match(regexp_replace(minute, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(minute, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(minute, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS minute,
         CASE WHEN regexp_full_match(regexp_replace(duration_sec, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(duration_sec, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(duration_sec, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS duration_sec,
         CASE WHEN lower(regexp_replace(polarity, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('good', 'bom') THEN 'bom' ELSE 'mau' END AS polarity,
         phase,
         zone,
         categories,
         qualifiers,
         players_involved_names,
         players_involved,
         priority,
         description,
         match_ref || ' vs ' || adversario AS jogo_label
  FROM raw_exports
),
default_view AS (
  SELECT * FROM loaded
  WHERE analyst IS NOT NULL AND jogo_label IS NOT NULL AND phase IS NOT NULL AND polarity IS NOT NULL
),
category_mentions AS (
  SELECT export_id, analyst, match_ref, jogo_label, phase, zone, polarity, minute, category
  FROM (SELECT *, regexp_replace(unnest(string_split(categories, ';')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS category FROM default_view)
  WHERE category <> ''
),
qualifier_mentions AS (
  SELECT export_id, analyst, match_ref, jogo_label, phase, zone, polarity, minute, qualifier
  FROM (SELECT *, regexp_replace(unnest(string_split(qualifiers, ';')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS qualifier FROM default_view)
  WHERE qualifier <> ''
),
player_tokens AS (
  SELECT export_id, analyst, match_ref, jogo_label, phase, zone, polarity, token
  FROM (SELECT *, regexp_replace(unnest(string_split(players_involved_names, ';')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS token FROM default_view)
  WHERE token <> ''
),
player_mentions AS (
  SELECT * FROM (
    SELECT export_id, analyst, match_ref, jogo_label, phase, zone, polarity,
           CASE WHEN regexp_matches(token, '(?s)^#?([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN TRY_CAST(regexp_extract(token, '(?s)^#?([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 1) AS BIGINT) END AS player_num,
           CASE WHEN regexp_matches(token, '(?s)^#?([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$') THEN regexp_replace(regexp_extract(token, '(?s)^#?([0-9]+)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(.*)$', 2), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE token END AS player_name
    FROM player_tokens
  ) WHERE player_name <> ''
),
checked AS (
  SELECT *,
         minute IS NOT NULL AND NOT (regexp_full_match(regexp_replace(minute, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(minute, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE))) AS bad_minute,
         duration_sec IS NOT NULL AND NOT (regexp_full_match(regexp_replace(duration_sec, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(duration_sec, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE))) AS bad_duration,
         polarity IS NULL OR lower(regexp_replace(polarity, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('good', 'bad', 'bom', 'mau') AS unknown_polarity,
         analyst IS NULL OR match_ref IS NULL OR phase IS NULL AS missing_required
  FROM raw_exports
)
