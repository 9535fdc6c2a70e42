"""Batch jobs that apply the operators to the workforce tables in a data directory."""
