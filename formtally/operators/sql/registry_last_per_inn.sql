SELECT inn, row_no, hash, entries FROM last_entry
