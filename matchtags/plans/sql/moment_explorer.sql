-- Unexpanded moments of the default view with every drill-down filter at 'all'.
SELECT analyst, match_ref, minute, polarity, phase, categories, qualifiers, zone, players_involved_names, priority, description
FROM default_view
