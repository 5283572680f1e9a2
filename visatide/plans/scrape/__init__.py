"""Extract tables from scraped search results and repair ragged rows."""
