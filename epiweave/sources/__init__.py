"""Feed schemas, and readers that apply them to Parquet tables and CSV files."""
