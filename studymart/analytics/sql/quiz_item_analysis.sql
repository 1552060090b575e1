WITH results AS (
    SELECT *, (sum(best_score) OVER student - best_score) / nullif(count(*) OVER student - 1, 0) AS elsewhere
    FROM best_results JOIN quiz USING (quiz_id)
    WINDOW student AS (PARTITION BY student_id)
)
SELECT quiz_id, count(*) AS students, median(best_score::DOUBLE) AS median_result,
       count(*) FILTER (best_score >= 60) AS passed_fixed,
       CASE WHEN max_score > 0 THEN count(*) FILTER (best_score >= 0.6 * max_score) END AS passed_relative,
       CASE WHEN count(elsewhere) >= 3 AND count(DISTINCT elsewhere) > 1
                 AND count(DISTINCT best_score) FILTER (elsewhere IS NOT NULL) > 1
            THEN round(corr(best_score, elsewhere), 6) END AS discrimination
FROM results GROUP BY quiz_id, max_score
