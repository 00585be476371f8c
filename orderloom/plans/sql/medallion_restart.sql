SELECT table_name, row_count, control_total, if(layer = 'gold', 2, 1) AS written_in_attempt FROM medallion_run
