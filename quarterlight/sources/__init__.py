"""Data sources and sinks: table folders, the store, CSV files, workbooks and the vendor API."""
