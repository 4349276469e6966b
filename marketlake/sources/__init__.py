"""Scans of landed inputs and the stored-table folder."""
