"""Road safety: accidents, dangerous driving, incident alerts and patrol response times."""
