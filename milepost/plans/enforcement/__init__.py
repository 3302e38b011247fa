"""Speed enforcement jobs that extend the core speeding report."""
