"""Data quality checks for the feeds and track tables, and quarantines for records that fail them."""
