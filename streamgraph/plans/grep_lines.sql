-- Lines containing 'dog', with file and line number.
SELECT file_path, line_no, value FROM corpus_lines WHERE contains(value, 'dog')
