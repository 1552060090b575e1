SELECT *, count(*) OVER (PARTITION BY quiz_id) AS takers,
       rank() OVER (PARTITION BY quiz_id ORDER BY best_score DESC) AS score_rank,
       round(1000 * (rank() OVER (PARTITION BY quiz_id ORDER BY best_score) - 1) / takers) / 10 AS beats_pct
FROM best_results
