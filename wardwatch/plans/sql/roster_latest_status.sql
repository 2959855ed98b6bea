SELECT * FROM latest_patient_status JOIN roster_patients USING (patient_id)
