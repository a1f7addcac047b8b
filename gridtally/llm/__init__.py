"""Text preprocessing for language-model training: filtering, deduplication and tokenisation.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text``
column. Additional columns may have any name. Operators that return their input rows pass those
columns through, except that an output column overwrites an input column of the same name.
"""
