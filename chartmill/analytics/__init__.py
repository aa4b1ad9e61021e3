"""Chart analyses. Each takes a `Charts` instance and returns a DataFrame."""
