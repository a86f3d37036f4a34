"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, tokenization, sharding and chat formatting as Spark jobs."""
