-- Text lines unchanged.
SELECT line_no, line FROM text_lines
