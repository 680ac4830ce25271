"""Readers of tables and uploaded text files; writers of matchings."""
