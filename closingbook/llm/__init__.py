"""Operators that prepare text corpora for language-model training, and the jobs that apply them."""
