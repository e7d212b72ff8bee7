"""Statistical models fitted on the reports."""
