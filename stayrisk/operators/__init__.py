"""DataFrame operators, from data cleaning to feature attribution."""
