"""Column expressions: line parsers, UTF-8 decoding, tokenizers, formats."""
