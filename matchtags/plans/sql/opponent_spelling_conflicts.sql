-- Matches whose current-format rows spell the opponent in several ways or unlike the register.
, s AS (
  SELECT match_ref, list_sort(list(DISTINCT adversario)) AS spellings
  FROM raw_exports WHERE tagged_at IS NOT NULL AND match_ref IS NOT NULL AND adversario IS NOT NULL
  GROUP BY match_ref
)
SELECT s.match_ref, s.spellings, m.adversario AS register_adversario
FROM s LEFT JOIN matches m ON m.match_ref = s.match_ref
WHERE len(s.spellings) > 1 OR (m.adversario IS NOT NULL AND s.spellings[1] <> m.adversario)
