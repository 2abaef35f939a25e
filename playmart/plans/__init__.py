"""ETL pipeline that loads raw files into staging, and staging into the star schema."""
