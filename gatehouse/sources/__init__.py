"""Reading and writing tables: Parquet sources, CSV drops, JDBC tables, the warehouse."""
