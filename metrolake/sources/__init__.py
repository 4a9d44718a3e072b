"""Reading raw inputs and reading/writing the lake's tables."""
