-- One row per qualifier mention of the default view.
SELECT * FROM qualifier_mentions
