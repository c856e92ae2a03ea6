"""Data quality audits beyond failure counts: diagnosis, financial impact and remediation."""
