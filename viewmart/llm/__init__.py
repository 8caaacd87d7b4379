"""Text preprocessing for language model training: archiving, filtering, deduplication, mixing and packing."""
