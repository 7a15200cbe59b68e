"""Attack type classification, from vocabulary building to evaluation, and anomaly detection."""
