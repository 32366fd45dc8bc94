"""Reports and audits that take DataFrames, so they work on both stored and derived tables."""
