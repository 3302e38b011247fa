"""Data quality checks: invalid values, out-of-order reports, outages and cloned transponders."""
