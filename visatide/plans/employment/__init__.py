"""Employment figures by region, occupation group and month, as reported in successive releases."""
