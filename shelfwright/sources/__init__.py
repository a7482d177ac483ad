"""Declared schemas and batch and streaming readers for the replicated shop tables."""
