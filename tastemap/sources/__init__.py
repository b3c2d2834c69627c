"""Sources and sinks: parquet tables, delivered text files, output folders."""
