"""Readers and writers for tables, raw CSVs, published outputs, splits, models and the run log."""
