"""Training-data preparation: deduplication, filtering, scanning, tokenising and packing of documents."""
