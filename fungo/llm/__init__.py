"""Text corpus preprocessing for LLM training: filtering, deduplication, tokenisation, packing and search."""
