"""Corpus preparation for language-model training: cleaning, deduplication, search, tokenization and archives.

Every operator has defined behaviour for any input. Unless documented otherwise, null text is
treated as empty, null and duplicate ids pass through, each input row produces its own output,
empty input produces an empty result, and columns that an operator does not reference never
affect its result.
"""
