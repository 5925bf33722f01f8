"""Text preprocessing for LLM training: document filtering, deduplication, scoring, counting and packing.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` if they compare documents. Unless
documented otherwise, they return one output row per input row, treat null text as empty, and pass through all
other columns. A result column overwrites any input column of the same name.
"""
