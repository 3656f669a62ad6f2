"""Writers: the Parquet archive and history, and result tables (Parquet or JDBC)."""
