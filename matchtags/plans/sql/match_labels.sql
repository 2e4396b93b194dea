-- Distinct (match code, match label) pairs of the default view.
SELECT DISTINCT match_ref, jogo_label FROM default_view WHERE match_ref IS NOT NULL AND jogo_label IS NOT NULL
