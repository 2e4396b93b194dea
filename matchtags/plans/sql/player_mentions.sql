-- One row per player mention of the default view.
SELECT * FROM player_mentions
