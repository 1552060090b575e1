SELECT unnest(generate_series(min(enroll_date), max(enroll_date), INTERVAL 1 DAY))::DATE AS full_date FROM enrollment
