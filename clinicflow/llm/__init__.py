"""Preparation of text corpora for language-model training: extraction, filtering, near-duplicate removal,
decontamination, scans, scoring and tokenization of whole document tables."""
