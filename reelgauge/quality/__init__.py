"""Data quality: input cleaning, quarantine of invalid records, and audits."""
