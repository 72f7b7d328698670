SELECT vehicle_id, first(vehicle_id) OVER spellings AS usual_id,
       row_count, first(row_count) OVER spellings AS usual_rows
FROM (
    SELECT vehicle_id, count(*) AS row_count FROM telemetry_silver
    WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
)
WINDOW spellings AS (PARTITION BY lower(trim(vehicle_id, ' ')) ORDER BY row_count DESC, vehicle_id)
QUALIFY vehicle_id <> usual_id
