"""Feed specifications and readers for delivered data."""
