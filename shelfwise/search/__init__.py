"""Text search: build an inverted index, rank with BM25 and evaluate against relevance judgements."""
