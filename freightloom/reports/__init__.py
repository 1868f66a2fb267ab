"""The standard operational and historical reports."""
