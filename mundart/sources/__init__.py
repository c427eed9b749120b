"""Readers: corpus tables, the JSON tag catalog, taxonomy and TEI files,
vertical files and snapshots."""
