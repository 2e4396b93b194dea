-- Moments on which each pair of different categories was tagged together.
, toks AS (
  SELECT v.rid, u.category
  FROM (SELECT row_number() OVER () AS rid, list_distinct(list_filter(list_transform(string_split(categories, ';'), lambda t: regexp_replace(t, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda t: t <> '')) AS cats FROM default_view) v,
       unnest(v.cats) AS u(category)
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_moments
FROM toks a JOIN toks b ON a.rid = b.rid AND a.category < b.category
GROUP BY ALL
