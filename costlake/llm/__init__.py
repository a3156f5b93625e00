"""Training-data operators: scoring, deduplicating, cleaning, mixing and packing text corpora.

Nothing else in the package imports this one.
"""
