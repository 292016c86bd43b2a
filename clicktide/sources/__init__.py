"""Readers for stored tables and for message topics."""
