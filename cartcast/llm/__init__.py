"""Jobs that prepare text for language-model training: filtering, deduplication,
decontamination, mixing, tokenisation and vector search over document tables."""
