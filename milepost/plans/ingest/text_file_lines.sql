SELECT raw_line FROM report_lines
