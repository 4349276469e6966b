"""Training-data operators: cleaning, deduplicating, labelling and encoding text corpora."""
