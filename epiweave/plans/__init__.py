"""The state, county and respiratory extracts and their intermediate tables."""
