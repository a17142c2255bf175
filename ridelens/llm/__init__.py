"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Each operator has its own module and works on any DataFrame with a text column; ``queries`` applies them to stored
tables. Unless documented otherwise, operators treat null text as empty, return identical results for duplicate rows,
and preserve the other input columns, overwriting any that share a name with an output column.
"""
