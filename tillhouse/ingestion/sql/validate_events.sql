WITH lines AS (SELECT * FROM landing_lines)
SELECT line_id, event_id, verdict FROM {{line_verdicts}}
