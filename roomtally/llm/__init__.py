"""Preparing text corpora for language-model training: filters, near-duplicate removal,
tokenising, sharding and scoring, each as Spark jobs over whole tables."""
