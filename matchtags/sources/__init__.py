"""Readers of uploaded exports and their schemas."""
