"""Preparing training data for language models: cleaning, de-duplicating,
formatting, packing and searching large document collections."""
