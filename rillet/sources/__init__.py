"""Sources: text files and spool folders, JDBC tables, partitioned logs and custom readers."""
