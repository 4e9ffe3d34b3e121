"""Sources and sinks: Parquet, CSV, spreadsheet workbooks and versioned datasets."""
