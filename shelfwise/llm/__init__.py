"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Operators take a table of documents with at least `doc_id` and `text`, and handle edge cases consistently:

- Null text is treated as empty. A null id, language or source is treated as a regular value.
- Rows are identified by id and text together, so duplicate ids are allowed. Every input row gets its own result.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Texts are never truncated or split. Each is processed by a single task, with peak memory of up to 100 times its
  size, so 1 GB of memory per core supports texts of about 10 MB.
- Empty input produces an empty result with the usual schema.
"""
