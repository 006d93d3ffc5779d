"""Column-level helpers: calendar rules and numeric guards."""
