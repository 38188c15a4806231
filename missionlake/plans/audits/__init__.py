"""Data quality checks for records that a load drops, wrongly accepts or double-counts."""
