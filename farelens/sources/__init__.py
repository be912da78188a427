"""Readers for offer tables, raw feed lines and stored artifacts."""
