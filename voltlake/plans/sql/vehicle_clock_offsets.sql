SELECT vehicle_id, day, count(*) AS row_count,
       count(*) FILTER (own_lead > 0 AND NOT is_glitch) AS ahead_rows,
       count(*) FILTER (is_glitch) AS glitch_rows, max(clock_lead) AS lead_seconds
FROM ${clock_leads}
WHERE vehicle_id IS NOT NULL
GROUP BY ALL
