"""Preparing training corpora for language models: cleaning, de-duplication, mixing and packing."""
