SELECT patient_id, reading_time, alert_type,
       CASE alert_type
            WHEN 'FALL_DETECTED' THEN 'Fall detected: patient may require immediate assistance.'
            WHEN 'EMERGENCY_HEALTH_ALERT' THEN format(
                'Emergency alert: SpO2 at {}% and heart rate at {} bpm detected.',
                coalesce(spo2::VARCHAR, 'N/A'), coalesce(heart_rate::VARCHAR, 'N/A'))
            WHEN 'HIGH_RISK_ALERT' THEN format(
                'High risk alert: systolic BP at {} mmHg and respiratory rate at {} breaths/min.',
                systolic_bp, coalesce(respiratory_rate::VARCHAR, 'N/A'))
            WHEN 'WARNING_HEALTH_ALERT' THEN format(
                'Warning: heart rate elevated at {} bpm. Monitor closely.',
                coalesce(heart_rate::VARCHAR, 'N/A'))
            WHEN 'LOW_SENSOR_BATTERY' THEN 'Low sensor battery: device battery is below 15%.'
            ELSE 'No alert.' END
       || if(low_battery AND alert_type <> 'LOW_SENSOR_BATTERY', ' Sensor battery is critically low.', '')
           AS alert_message
FROM enrich_vitals
JOIN reading_alerts USING (patient_id, reading_time)
