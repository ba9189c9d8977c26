"""Data quality: constraint checks, dependency analysis and column profiles."""
