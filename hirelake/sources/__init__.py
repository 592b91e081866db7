"""Readers, writers and catalog publishing."""
