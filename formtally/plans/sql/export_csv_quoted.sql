SELECT record FROM quoted_records WHERE NOT by_file
