-- One row per category mention of the default view.
SELECT * FROM category_mentions
