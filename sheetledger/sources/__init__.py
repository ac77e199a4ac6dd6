"""Sources and sinks: workbook folders, the Parquet store, CSV exports, relational databases and scratch space."""
