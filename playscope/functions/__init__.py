"""Column expressions: text cleaning, tokenizers, scores, bins and labels."""
