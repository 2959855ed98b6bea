-- Each message once, with its JSON object, its time and the reason for which it is rejected.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM (SELECT DISTINCT * FROM sensor_messages)
), timed AS (
    SELECT *,
           if(regexp_full_match(body ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z'),
              try_strptime(body ->> 'timestamp', '%Y-%m-%dT%H:%M:%S.%gZ'), NULL)::TIMESTAMPTZ AS event_time
    FROM objects
)
SELECT *,
       CASE WHEN topic NOT IN ('health.vitals', 'health.blood_pressure', 'health.glucose',
                               'health.activity', 'health.fall_safety') THEN 'unknown_topic'
            WHEN body IS NULL THEN 'bad_json'
            WHEN (body ->> 'patient_id') IS NULL THEN 'no_patient'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN received_at > event_time + INTERVAL 30 SECONDS THEN 'late' END AS reason
FROM timed
