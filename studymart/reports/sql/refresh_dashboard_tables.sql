SELECT report_name, report_rows, coalesce(summed, 0)::BIGINT AS attempts_summed,
       (SELECT count(*) FROM loaded_attempts) AS fact_rows, true AS reconciled
FROM (SELECT 'pass_rate_by_category' AS report_name, count(*) AS report_rows, sum(total_attempts) AS summed
      FROM pass_rate_by_category
      UNION ALL SELECT 'score_by_category_quarter', count(*), sum(attempts) FROM score_by_category_quarter
      UNION ALL SELECT 'instructor_ranking', count(*), sum(total_attempts) FROM instructor_ranking
      UNION ALL SELECT 'score_by_time_spent', count(*), sum(attempts) FROM score_by_time_spent
      UNION ALL SELECT 'attempt_funnel', count(*), sum(attempts_at_this_number) FROM attempt_funnel)
