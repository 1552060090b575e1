SELECT table_name, rows_rejected AS violations, published, CASE WHEN published THEN rows_after ELSE rows_before END AS visible_rows
FROM (SELECT *, sum(rows_rejected) OVER () = 0 AS published FROM run_full_etl)
