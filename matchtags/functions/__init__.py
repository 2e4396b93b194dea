"""Column functions: cleaning, parsing and display formatting."""
