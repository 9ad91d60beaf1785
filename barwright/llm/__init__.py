"""Prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Each one
documents how it handles nulls, duplicate rows and extra columns. Empty input always produces empty
output, and invalid UTF-8 bytes are treated as U+FFFD. Intermediate tables are written to
`spark.checkpoint.dir`, so losing an executor only reruns its in-flight tasks. The rest of the
library does not depend on this package.
"""
