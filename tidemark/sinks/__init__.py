"""Writers: text files, keyed source tables, change logs, load offsets and JDBC."""
