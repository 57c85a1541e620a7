SELECT line_no, file_name, status, hash, inn FROM lines_by_name
