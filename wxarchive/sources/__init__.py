"""Fixed-width and CSV sources of the archive."""
