"""Remove boilerplate lines, including those that differ only in a date, a name or a count.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al., 2017, "Drain"). The first level is the
token count and the next levels are the leading tokens. Within a leaf, a token that appears at the same position in
many documents is constant, and any other token is a variable field. In a large corpus field values recur too, so each
line has a second, more general template that also masks tokens much rarer than the rest of the line.

The tree is never built on a single machine. Each node is identified by the hash of its path and its support is counted
over the whole corpus, so templates do not depend on line order and no leaf has to fit in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from shelfwise.functions.arrays import bind
from shelfwise.llm import ragged
from shelfwise.llm.exchange import Counts, Keys, cap_duplicates, with_corpus_counts
from shelfwise.llm.hashing import GOLDEN_GAMMA, hash_ranges, mix, split_words
from shelfwise.llm.rows import ROW_KEY_DDL, attach, keyed_texts, unique_column_name
from shelfwise.workspace import Scratch, materialize

WILDCARD = "<*>"
_LINES = f"{ROW_KEY_DDL}, line_number int, text string"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for extracting line templates and deciding which ones are boilerplate.

    min_documents:  minimum document frequency for a token to be constant, and for a template to be dropped.
    depth:          number of leading tokens that determine the leaf.
    min_constant:   minimum fraction of a line's plain tokens that must be constant; otherwise it is matched verbatim.
    field_bytes:    tokens containing any of these characters are presumed variable; all other tokens are plain.
    min_share:      in the more general template, a constant token needs this fraction of the support reached by
                    `min_constant` of the line's plain tokens. A threshold relative to the whole leaf would hide a
                    rare template that shares its leaf with a frequent one.
    long_tokens:    token count from which a line is considered too long to recur verbatim by chance.
    min_copies:     minimum number of documents that must contain a long line verbatim for it to be dropped.
    """

    min_documents: int = 5
    depth: int = 2
    min_constant: float = 0.6
    field_bytes: bytes = b"0123456789@"
    min_share: float = 0.5
    long_tokens: int = 13
    min_copies: int = 2

    def copies_needed(self, lengths: np.ndarray) -> np.ndarray:
        """Return, for each line length, the document frequency at which a verbatim line is dropped."""
        return np.where(
            lengths >= self.long_tokens,
            min(self.min_copies, self.min_documents),
            self.min_documents,
        )


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return (row, line_number, template, n_documents) for lines whose template recurs. Line numbers start at 0."""
    with Scratch(docs.sparkSession, "line-templates") as scratch:
        lines = cap_duplicates(keyed_texts(docs))
        for step, schema, bytes_per_key in (
            (_LeafFilter, _LINES, 40),
            (_TemplateExtractor, f"{_LINES}, needed bigint", 5),
        ):
            lines = scratch.store(
                with_corpus_counts(
                    lines, partial(step, tree=tree), schema, np.uint64, bytes_per_key
                )
            )
        schema = f"{ROW_KEY_DDL}, line_number int, template string, n_documents bigint"
        return scratch.keep(
            with_corpus_counts(lines, _TemplateFilter, schema, np.uint64, 20)
        )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove every line whose template recurs across documents from `text`, and add `n_dropped_lines`.

    Text is split on line feeds and blank lines are preserved. A line repeated within one document counts once, as do
    duplicate rows. Null text stays null, and text with all its lines removed becomes an empty string.
    """
    dropped_col = unique_column_name(docs, "_dropped")
    dropped = (
        find_recurring_lines(docs, tree)
        .groupBy("row")
        .agg(collect_set("line_number").alias(dropped_col))
    )
    n_dropped = coalesce(array_size(dropped_col), lit(0)).cast("bigint")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), col(dropped_col)
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    cleaned = bind(split("text", "\n"), join_remaining_lines)
    updates = {
        "text": when(n_dropped > 0, cleaned).otherwise(col("text")),
        "n_dropped_lines": n_dropped,
    }
    return (
        attach(docs, materialize(dropped, "dropped-lines"))
        .withColumns(updates)
        .drop(dropped_col)
    )


def _document_hashes(row_keys: pa.ChunkedArray) -> np.ndarray:
    ids, text_hashes = (
        field.fill_null(0).to_numpy().view(np.uint64) for field in row_keys.flatten()
    )
    return mix(mix(ids) + text_hashes)


def _document_frequency_keys(
    keys: np.ndarray, row_indices: np.ndarray, row_keys: pa.ChunkedArray
) -> Keys:
    """Weight each key to count once per document, so that its total is its document frequency."""
    pair_hashes = keys + _document_hashes(row_keys)[row_indices]
    order = np.argsort(pair_hashes)
    weights = np.zeros(len(keys), np.uint8)
    weights[order[ragged.run_offsets(pair_hashes[order])[:-1]]] = 1
    return Keys(keys, keys, weights)


class _ParsedLines:
    """Tokenized lines and the parse tree leaf of each line."""

    def __init__(self, lines: pa.Array | pa.ChunkedArray, tree: TemplateTreeConfig):
        self.data = ragged.unpack(lines)[0]
        self.words = words = split_words(lines, fold_case=False)
        self.lengths = np.diff(words.offsets)
        is_field_byte = np.isin(np.arange(256), list(tree.field_bytes))
        field_byte_mask = np.frombuffer(
            self.data.tobytes().translate(is_field_byte.tobytes()), bool
        )
        self.plain = np.ones(len(words.hashes), bool)
        self.plain[
            np.searchsorted(words.starts, np.flatnonzero(field_byte_mask), "right") - 1
        ] = False
        self.leaves = mix(self.lengths.astype(np.uint64) + GOLDEN_GAMMA)
        for level in range(tree.depth):
            has_token = self.lengths > level
            token_idx = words.offsets[:-1][has_token] + level
            self.leaves[has_token] = mix(
                self.leaves[has_token] + words.hashes[token_idx] * self.plain[token_idx]
            )


class _LeafFilter:
    """Splits documents into lines and keeps those whose leaf meets the document frequency threshold."""

    def __init__(self, docs: pa.Table, tree: TemplateTreeConfig):
        self.rows = docs["row"]
        doc_lines = pc.split_pattern(docs["text"].combine_chunks(), "\n")
        self.lines = doc_lines.flatten()
        self.offsets = doc_lines.offsets.to_numpy()
        parsed = _ParsedLines(self.lines, tree)
        self.filled = np.flatnonzero(parsed.lengths)
        self.needed = tree.copies_needed(parsed.lengths[self.filled])
        self.owners = ragged.segment_ids(self.offsets)[self.filled]
        self.keys = _document_frequency_keys(
            parsed.leaves[self.filled], self.owners, self.rows
        )

    def finish(self, counts: Counts) -> pa.Table:
        is_frequent = counts.totals >= self.needed
        line_idx = self.filled[is_frequent]
        doc_idx = self.owners[is_frequent]
        line_nums = (line_idx - self.offsets[doc_idx]).astype(np.int32)
        return pa.table(
            {
                "row": self.rows.take(doc_idx),
                "line_number": line_nums,
                "text": self.lines.take(line_idx),
            }
        )


class _TemplateExtractor:
    """Converts lines to templates, one row per template. Long lines are also emitted verbatim."""

    def __init__(self, lines: pa.Table, tree: TemplateTreeConfig):
        self.lines, self.tree = lines, tree
        self.parsed = parsed = _ParsedLines(lines["text"], tree)
        line_idx = ragged.segment_ids(parsed.words.offsets)
        positions = ragged.concat_ranges(
            np.zeros_like(parsed.lengths), parsed.lengths
        ).view(np.uint64)
        node_hashes = mix(
            parsed.leaves[line_idx] + positions * GOLDEN_GAMMA + parsed.words.hashes
        )
        self.keys = _document_frequency_keys(
            node_hashes[parsed.plain], line_idx[parsed.plain], lines["row"]
        )

    def finish(self, counts: Counts) -> pa.Table:
        parsed = self.parsed
        tree = self.tree
        offsets = self.parsed.words.offsets
        support = np.zeros(len(parsed.plain), np.int64)
        support[parsed.plain] = counts.totals
        core_support = np.repeat(self._core_support(support), parsed.lengths)
        maskable = core_support >= tree.min_documents
        rare = maskable & (support < tree.min_documents)
        relatively_rare = maskable & ~rare & (support < tree.min_share * core_support)
        has_fields = ragged.segment_sums(rare, offsets) > 0
        templates = [
            self._templates(
                np.flatnonzero(~has_fields | (parsed.lengths >= tree.long_tokens)),
                np.zeros_like(rare),
            ),
            self._templates(np.flatnonzero(has_fields), rare),
            self._templates(
                np.flatnonzero(ragged.segment_sums(relatively_rare, offsets)),
                rare | relatively_rare,
            ),
        ]
        return pa.concat_tables(templates)

    def _core_support(self, support: np.ndarray) -> np.ndarray:
        """Return, for each line, the document frequency reached by a `min_constant` fraction of its plain tokens."""
        offsets = self.parsed.words.offsets
        n_required = np.ceil(
            self.tree.min_constant * ragged.segment_sums(self.parsed.plain, offsets)
        ).astype(np.int64)
        sorted_support = np.sort(ragged.segment_ids(offsets) << 32 | support).astype(
            np.uint32
        )
        return sorted_support[offsets[1:] - np.maximum(n_required, 1)]

    def _templates(self, lines: np.ndarray, is_variable: np.ndarray) -> pa.Table:
        """Replace variable tokens in `lines` with wildcards, and add the document frequency `needed` to drop each."""
        words = self.parsed.words
        lengths = self.parsed.lengths[lines]
        token_idx = ragged.concat_ranges(words.offsets[lines], lengths)
        starts = words.starts[token_idx]
        sizes = words.ends[token_idx] - words.starts[token_idx]
        tokens = ragged.to_binary_array(
            self.parsed.data[ragged.concat_ranges(starts, sizes)],
            ragged.offsets_of(sizes),
        )
        masked_tokens = pc.if_else(
            is_variable[token_idx], WILDCARD, tokens.view(pa.string())
        )
        templates = pc.binary_join(
            ragged.to_list_array(masked_tokens, ragged.offsets_of(lengths)), " "
        )
        is_verbatim = (
            ragged.segment_sums(is_variable[token_idx], ragged.offsets_of(lengths)) == 0
        )
        thresholds = np.where(
            is_verbatim, self.tree.copies_needed(lengths), self.tree.min_documents
        )
        line_keys = self.lines.select(["row", "line_number"]).take(lines)
        return line_keys.append_column("text", templates).append_column(
            "needed", pa.array(thresholds)
        )


class _TemplateFilter:
    """Filters templates by document frequency and keeps the most frequent one for each line."""

    def __init__(self, lines: pa.Table):
        self.lines = lines
        data, offsets = ragged.unpack(lines["text"])
        hashes = mix(hash_ranges(data, offsets[:-1], offsets[1:]))
        self.keys = _document_frequency_keys(
            hashes, np.arange(len(lines)), lines["row"]
        )

    def finish(self, counts: Counts) -> pa.Table:
        templates = self.lines.select(["row", "line_number", "text"]).rename_columns(
            {"text": "template"}
        )
        with_counts = templates.append_column(
            "n_documents", pa.array(counts.totals, pa.int64())
        )
        recurring = with_counts.filter(counts.totals >= self.lines["needed"].to_numpy())
        recurring = recurring.sort_by(
            [("n_documents", "descending"), ("template", "ascending")]
        )
        line_keys = mix(
            _document_hashes(recurring["row"])
            + recurring["line_number"].to_numpy().astype(np.uint64)
        )
        return recurring.take(np.unique(line_keys, return_index=True)[1])
