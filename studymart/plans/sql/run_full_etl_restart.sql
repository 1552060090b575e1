SELECT phase, table_name, visible_rows, visible_rows AS distinct_keys
FROM (SELECT table_name, unnest(['stopped', 'resumed', 'repeated']) AS phase,
             unnest([rows_before, rows_after, rows_after]) AS visible_rows
      FROM run_full_etl)
