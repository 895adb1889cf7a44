"""Feed-agnostic DataFrame operators for panel time series, parameterized by column name."""
