"""Jobs that incrementally update warehouse tables."""
