"""Text operators for preparing training corpora: counting, cleaning, deduplicating, mixing and encoding."""
