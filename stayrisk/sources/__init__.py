"""Readers and writers: input tables, CSV exports, saved models and published outputs."""
