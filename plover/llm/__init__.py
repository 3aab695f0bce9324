"""Operators for preparing text corpora: filters, joins, searches and encodings of whole documents."""
