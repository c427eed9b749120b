"""Writers: one file per document (TEI transcripts, speaker file, taxonomy),
ordered line files (the vertical corpus) and snapshots."""
