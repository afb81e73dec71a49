"""Readers and writers for exports, service responses, stored tables and files."""
