"""Text-corpus preparation: cleaning, filtering, deduplicating, encoding and sharding documents."""
