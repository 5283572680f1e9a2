"""Jobs that process JSON replies recorded from the reporting dashboard."""
