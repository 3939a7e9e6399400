"""Jobs composed from the operators, each returning a DataFrame."""
