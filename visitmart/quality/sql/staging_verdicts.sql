-- uses: known_entities, landed_records, latest_manifest, previous_manifest, orphan_rows
WITH sizes AS (
    SELECT source, entity, id_field, count(record) AS landed, count(record_id) AS ids, count(DISTINCT record_id) AS different
    FROM known_entities LEFT JOIN landed_records USING (entity) GROUP BY ALL
), identified AS (
    SELECT *, format('{}_{}.{}', source, entity, id_field) AS label
    FROM sizes WHERE entity NOT IN ('payers', 'patient_profile_history')
), faults (name, found) AS (
    SELECT 'not_null::' || label, landed - ids FROM identified
    UNION ALL SELECT 'unique::' || label, landed - different FROM identified
    UNION ALL
    SELECT 'referential_integrity::' || relationship, ifnull(sum(row_count), 0)
    FROM unnest(['encounter_patient', 'encounter_provider', 'encounter_clinic', 'claim_encounter', 'claim_patient',
                 'claim_payer', 'referral_patient', 'profile_patient']) AS gated (relationship)
    LEFT JOIN orphan_rows USING (relationship) GROUP BY ALL
)
SELECT name, if(found = 0, 'pass', 'fail') AS status, found::DOUBLE AS observed, 'error' AS severity FROM faults
UNION ALL
SELECT format('manifest_row_count::{}.{}', source, entity), if(landed = row_count, 'pass', 'fail'), landed, 'error'
FROM sizes LEFT JOIN latest_manifest USING (source, entity)
UNION ALL
SELECT format('row_count_delta::{}.{}', source, entity), if(factor BETWEEN 0.5 AND 2, 'pass', 'fail'), round(factor, 4), 'warning'
FROM (SELECT *, if(row_count = 0, 1, landed / row_count) AS factor FROM sizes JOIN previous_manifest USING (source, entity))
