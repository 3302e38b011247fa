SELECT * FROM line_exit_counts
