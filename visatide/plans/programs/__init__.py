"""Status classification of state nomination programs from their web pages, and fetch monitoring."""
