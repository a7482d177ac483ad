"""Data quality checks on the sources, and audits of what the reports omit or double-count."""
