"""Readers that turn stored text and tables into typed DataFrames."""
