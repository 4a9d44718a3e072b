"""Column-level building blocks: naming, null markers, clocks and classifications."""
