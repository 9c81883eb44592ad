"""Column-level functions: text cleaning, UTC calendar helpers, placeholders."""
