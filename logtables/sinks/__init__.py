"""Writers for the stored tables: replay-safe batch appends, date-partitioned log tables, JDBC."""
