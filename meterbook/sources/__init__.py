"""Reading landed files and lookups, and writing month folders, partitioned
tables, reports and catalog entries."""
