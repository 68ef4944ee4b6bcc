"""Text operators for preparing training corpora: dedup, filtering, counting, packing and archiving."""
