"""Market reports. Each pre-aggregates registrations and computes its metrics from the resulting counts."""
