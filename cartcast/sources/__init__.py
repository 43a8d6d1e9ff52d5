"""Readers and writers for input data, results, tables and models."""
