"""Column expressions: text normalisation, tokenizers and word-table lookups."""
