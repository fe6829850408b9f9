"""Writers: versioned Parquet datasets, CSV results and the histogram store."""
