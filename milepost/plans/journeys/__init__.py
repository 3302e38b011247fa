"""Per-vehicle analysis: trips, routes, speeds and vehicles travelling together."""
