"""Operators for preparing text corpora: de-duplication, decontamination,
tokenisation, toxicity and licence checks, sharding and page extraction."""
