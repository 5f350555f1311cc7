"""Data quality checks for the wide tables, and audits of the raw inputs that explain their contents."""
