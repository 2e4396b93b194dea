-- Headline indicators at the end of each day, from the uploads that were current then.
, days AS (
  SELECT CAST(unnest(generate_series(CAST(min(uploaded_at) AS DATE), CAST(max(uploaded_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM exports
),
picked AS (
  SELECT day, export_id FROM days JOIN exports ON CAST(uploaded_at AS DATE) <= day
  QUALIFY row_number() OVER (PARTITION BY day, analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) = 1
),
players AS (SELECT day, count(DISTINCT player_name) AS n FROM picked JOIN player_mentions USING (export_id) GROUP BY day),
moments_then AS (
  SELECT day, count(*) AS n_total, count(*) FILTER (WHERE polarity = 'bom') AS n_bom, count(DISTINCT match_ref) AS n_matches,
         avg(duration_sec) AS avg_duration_sec
  FROM picked JOIN default_view USING (export_id) GROUP BY day
)
SELECT day, coalesce(n_total, 0) AS n_total, coalesce(n_bom, 0) AS n_bom, coalesce(n_total - n_bom, 0) AS n_mau,
       coalesce(n_bom / n_total * 100, 0) AS pct_bom, coalesce((n_total - n_bom) / n_total * 100, 0) AS pct_mau,
       coalesce(n_matches, 0) AS n_matches, coalesce(players.n, 0) AS n_players, avg_duration_sec
FROM days LEFT JOIN moments_then USING (day) LEFT JOIN players USING (day)
