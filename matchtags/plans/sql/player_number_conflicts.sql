-- Players named with more than one shirt number.
SELECT player_name, list_sort(list(DISTINCT player_num) FILTER (WHERE player_num IS NOT NULL)) AS numbers, count(*) AS n_mentions
FROM player_mentions GROUP BY player_name
HAVING count(DISTINCT player_num) > 1
