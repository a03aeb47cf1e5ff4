"""Reading, importing, storing and exporting tables."""
