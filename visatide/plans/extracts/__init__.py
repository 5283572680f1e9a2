"""Monthly CSV extracts downloaded from the dashboard."""
