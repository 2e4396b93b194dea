-- The default view: loaded rows with a group, a match label and a phase.
SELECT * FROM default_view
