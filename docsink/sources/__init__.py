"""Input sources: typed tables, CSV, JSON Lines and previously stored documents."""
