SELECT feed, line_id, malformed, user_id, field2, field3 FROM staged_lines
