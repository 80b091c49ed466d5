"""Data quality checks, audits and profiles that report data issues and the effects of cleaning."""
