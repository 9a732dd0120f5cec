"""Column-level functions: URLs, article text, HTML, token ids and ROUGE."""
