"""Readers for landed feed tables and raw landing files."""
