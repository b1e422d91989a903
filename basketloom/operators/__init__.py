"""DataFrame-to-DataFrame transformations with no hardcoded data sources or console output."""
