WITH inputs AS (
    SELECT *, fall_detected::DOUBLE AS fall,
           [coalesce(heart_rate, 0), coalesce(spo2, 0), coalesce(temperature, 0), systolic_bp, diastolic_bp,
            coalesce(respiratory_rate, 0), glucose_level] AS vitals
    FROM enrich_vitals
)
SELECT patient_id, reading_time, vitals || [fall] AS status_features,
       vitals || [skin_temperature, battery_level] AS anomaly_features,
       vitals || [skin_temperature, battery_level, fall] AS risk_features,
       if(heart_rate IS NULL, NULL, repeat([heart_rate::DOUBLE], 5)) AS forecast_features
FROM inputs
