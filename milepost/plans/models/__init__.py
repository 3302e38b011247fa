"""Models fitted to the report feed: forecasting, classification, clustering and traffic curves."""
