"""Dashboard reports: each takes modelled DataFrames and returns a small result."""
