-- The raw tracking export lines with their line numbers.
SELECT line_no, line FROM tracking_lines
