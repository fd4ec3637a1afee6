"""Jobs that build the curated layer and export it to downstream systems."""
