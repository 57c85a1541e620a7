"""Readers and writers for source tables, the registry file and report files."""
