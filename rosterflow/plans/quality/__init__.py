"""Data quality jobs that profile the feed and measure the data loss caused by its fixed schema."""
