-- The patients whom the dashboard shows.
SELECT DISTINCT trim(patient_id, ' ') AS patient_id FROM patient_roster WHERE trim(patient_id, ' ') <> ''
