SELECT source_file, line_no, id, genres, nameless::INTEGER AS unknown_count FROM incoming
