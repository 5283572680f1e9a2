"""Column expressions for processing raw text: months, search terms, names, CSV, JSON and HTML."""
