WITH stages AS (
    SELECT DISTINCT course_id, sequence FROM course_module SEMI JOIN quiz USING (module_id)
    WHERE course_id IS NOT NULL AND sequence IS NOT NULL
), reached AS (
    SELECT DISTINCT course_id, sequence, student_id FROM course_attempts WHERE student_id IS NOT NULL
), first_missed AS (
    SELECT course_id, student_id, min(sequence) AS missed
    FROM (SELECT DISTINCT course_id, student_id FROM reached) JOIN stages USING (course_id)
    ANTI JOIN reached USING (course_id, student_id, sequence)
    GROUP BY ALL
), counted AS (
    SELECT course_id, sequence AS module_number, count(student_id) AS students,
           count(student_id) FILTER (missed IS NULL OR missed > sequence) AS students_unbroken
    FROM stages LEFT JOIN reached USING (course_id, sequence) LEFT JOIN first_missed USING (course_id, student_id)
    GROUP BY ALL
)
SELECT *, round(1000 * students_unbroken / nullif(first(students) OVER (PARTITION BY course_id ORDER BY module_number), 0)) / 10
           AS pct_of_first
FROM counted
