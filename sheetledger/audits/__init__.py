"""Data quality checks on pending workbooks and the store: rates, duplicates, spelling, template drift, foreign keys."""
