WITH winners AS (
    SELECT DISTINCT ON (patient_id) *
    FROM patient_updates
    WHERE patient_id IS NOT NULL AND change_kind IN ('upsert', 'delete')
    ORDER BY changed_at DESC, update_id DESC
)
SELECT *, 'untouched' AS outcome, NULL::BIGINT AS update_id
FROM patients ANTI JOIN winners USING (patient_id)
WHERE patient_id IS NOT NULL
UNION ALL
SELECT
    * EXCLUDE (update_id, changed_at, change_kind),
    if(patient_id IN (SELECT patient_id FROM patients), 'updated', 'inserted'), update_id
FROM winners
WHERE change_kind = 'upsert'
