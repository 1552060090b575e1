SELECT *, round(1000 * passed_attempts / total_attempts) / 10 AS pass_rate_pct
FROM (SELECT false AS is_total, category, count(*) AS total_attempts, sum(pass_flag)::BIGINT AS passed_attempts
      FROM loaded_attempts GROUP BY category
      UNION ALL
      SELECT true, 'ALL CATEGORIES', count(*), sum(pass_flag)::BIGINT FROM loaded_attempts)
