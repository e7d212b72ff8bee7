"""PII detection using regex patterns and a skip-chain CRF. The entry point is `tagging`."""
