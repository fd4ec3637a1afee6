"""Storage layer: warehouse tables and views, CSV exports, SQL databases and scratch space."""
