-- The training bands. A value has the grade of the first range, by precedence, that holds it.
SELECT * FROM (VALUES
    ('heart_rate', 60, 100, 0, 1), ('heart_rate', 50, 59, 1, 1), ('heart_rate', 101, 130, 1, 1),
    ('heart_rate', 40, 49, 2, 1), ('heart_rate', 131, 150, 2, 1),
    ('spo2', 95, 'inf'::DOUBLE, 0, 1), ('spo2', 90, 94, 1, 1), ('spo2', 85, 89, 2, 1),
    ('temperature', 36, 37.8, 0, 1), ('temperature', 35, 35.9, 1, 1), ('temperature', 37.9, 38.9, 1, 1),
    ('temperature', 39, 39.9, 2, 1),
    ('systolic_bp', 90, 140, 0, 1), ('systolic_bp', 161, 200, 2, 1), ('systolic_bp', 80, 200, 1, 2),
    ('diastolic_bp', 60, 90, 0, 1), ('diastolic_bp', 101, 130, 2, 1), ('diastolic_bp', 50, 130, 1, 2),
    ('respiratory_rate', 12, 20, 0, 1), ('respiratory_rate', 10, 11, 1, 1),
    ('respiratory_rate', 21, 30, 1, 1), ('respiratory_rate', 8, 9, 2, 1), ('respiratory_rate', 31, 35, 2, 1),
    ('glucose_level', 70, 140, 0, 1), ('glucose_level', 181, 250, 2, 1), ('glucose_level', 50, 250, 1, 2)
) ranges (vital, low, high, grade, precedence)
