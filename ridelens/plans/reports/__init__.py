"""Reports on the boarding archive."""
