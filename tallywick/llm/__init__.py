"""Operators that turn raw documents, web pages and conversations into training data.

The rest of the library does not depend on this subpackage. Its operators also require zstandard,
xxhash, sentencepiece and tokenizers on the driver and all executors.
"""
