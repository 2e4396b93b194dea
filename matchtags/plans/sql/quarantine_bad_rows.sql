-- Rows with at least one validation issue, with the issues in order.
SELECT export_id, analyst, match_ref, phase, minute AS minute_text, duration_sec AS duration_text, polarity AS polarity_text,
       list_filter([CASE WHEN bad_minute THEN 'minute' END, CASE WHEN bad_duration THEN 'duration' END,
                    CASE WHEN unknown_polarity THEN 'polarity' END, CASE WHEN missing_required THEN 'required' END],
                   lambda x: x IS NOT NULL) AS issues
FROM checked
WHERE bad_minute OR bad_duration OR unknown_polarity OR missing_required
