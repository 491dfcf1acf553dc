"""Jobs that load a warehouse and keep it up to date."""
