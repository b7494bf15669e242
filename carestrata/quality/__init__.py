"""Data quality: declarative column checks, the rows that fail them, and load audits."""
