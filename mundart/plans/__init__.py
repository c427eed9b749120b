"""Whole jobs over a corpus folder: queries, exports and conversions."""
