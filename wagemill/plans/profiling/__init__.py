"""Jobs that profile the raw tables before downstream use."""
