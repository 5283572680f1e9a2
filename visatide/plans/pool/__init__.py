"""EOI pool composition, changes over time, and comparisons with employment and visa places."""
