"""Readers for archive files: identity, members, GeoJSON and CSV lists."""
