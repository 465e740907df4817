"""Operators that prepare text for training language models: quality rules and scores,
near-duplicate and passage removal, decontamination, mixing, archives and chat rendering."""
