"""Operators that turn a web crawl into training data for a language model.

Most take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and empty input produces empty output.
- Ids need not be unique, and null ids sort last.
- Other columns pass through. An input column with the same name as an output column is overwritten.
- Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
