"""Readers for landing folders and declared feed schemas."""
