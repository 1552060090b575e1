SELECT * FROM dim_course WHERE DATE '2024-07-01' BETWEEN effective_date AND coalesce(end_date, 'infinity')
