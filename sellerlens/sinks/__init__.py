"""Writers: storage types, table creation, sorted, appended, overwritten and merged tables."""
