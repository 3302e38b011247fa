"""Traffic flow analysis: volumes, speeds and congestion."""
