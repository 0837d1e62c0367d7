"""Data quality checks: staged batch validation, load log reconciliation and trade-level audits."""
