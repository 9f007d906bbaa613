"""Readers and writers: declared-schema tables, versioned store folders,
JDBC databases and single-file quad databases."""
