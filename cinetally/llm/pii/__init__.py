"""PII detection and masking using weak supervision, implemented entirely in Spark SQL."""
