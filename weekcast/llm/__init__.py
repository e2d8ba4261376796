"""Training-data operators: cleaning, scanning, deduplicating and encoding large text tables."""
