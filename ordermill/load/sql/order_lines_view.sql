SELECT * FROM all_lines
