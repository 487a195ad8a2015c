"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import accumulate, combinations, pairwise, product

import sentencepiece
import tokenizers


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def extract_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def group_near_duplicates(
    rows: list[tuple], threshold: str = "0.75", width: int = 5
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) for each row, clustering by all-pairs Jaccard similarity."""
    shingles = [extract_shingles(text, width) for _, text in rows]
    min_jaccard = Fraction(threshold)
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if not shingles[a].isdisjoint(shingles[b]) and len(
            shingles[a] & shingles[b]
        ) >= min_jaccard * len(shingles[a] | shingles[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(doc_shingles), min(ids_by_label[label], default=None))
        for (doc_id, _), doc_shingles, label in zip(rows, shingles, labels)
    ]


def without_repeats(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Remove repeated `length`-byte substrings and return the remaining bytes and removed ranges of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (remaining, [run.span() for run in re.finditer(b"\1+", removal_mask)])
        )
    return results


class KneserNey:
    """A modified Kneser-Ney language model, implemented with the textbook recursion over dictionaries."""

    def __init__(
        self, texts: list[str | None], order: int, discounts: dict | None = None
    ):
        self.texts, self.order = texts, order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = discounts or {
            n: self._discounts(Counter(counts.values()))
            for n, counts in self.counts.items()
        }
        self.kept = {}
        self.total = Counter()
        self.claimed = Counter()
        for n, ngram_counts in self.counts.items():
            for ngram, count in ngram_counts.items():
                self.kept[ngram] = count - self.discounts[n][min(count, 3) - 1]
                self.total[ngram[:-1]] += count
                self.claimed[ngram[:-1]] += self.kept[ngram]

    def without(self, text: str | None) -> KneserNey:
        """Return the model retrained with the same discounts, holding out every copy of `text`."""
        training_texts = [
            other
            for other in self.texts
            if split_lowercase_words(other) != split_lowercase_words(text)
        ]
        return (
            self
            if len(training_texts) == len(self.texts)
            else KneserNey(training_texts, self.order, self.discounts)
        )

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if all(n[k] for k in range(1, 5)):
            y = n[1] / (n[1] + 2 * n[2])
            estimated = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimated) > 0:
                return estimated
        return [0.5, 1.0, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        padding = [""] * (self.order - 1)
        tokens = padding + split_lowercase_words(text) + padding
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (
                self.kept.get(ngram, 0)
                + (total - self.claimed[ngram[:-1]]) * backoff_prob
            )
            / total
            if total
            else backoff_prob
        )

    def perplexity(self, text: str | None) -> float | None:
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs)) if split_words(text) else None


def remove_template_lines(
    rows: list[tuple], min_documents: int, depth: int = 2
) -> list[tuple]:
    """Remove boilerplate lines using a dictionary-based prefix tree and return (doc_id, text, n_dropped_lines)."""

    def mask_tokens(line: str) -> list[str | None]:
        return [
            None if re.search("[0-9@]", token) else token for token in split_words(line)
        ]

    @cache
    def get_leaf_key(line: str) -> tuple:
        return len(mask_tokens(line)), *mask_tokens(line)[:depth]

    lines = [
        (row, line)
        for row in rows
        for line in (row[1] or "").split("\n")
        if split_words(line)
    ]
    docs_by_node = defaultdict(set)
    docs_by_template = defaultdict(set)
    docs_by_line = defaultdict(set)
    for row, line in lines:
        docs_by_line[tuple(split_words(line))].add(row)
        for node in enumerate(mask_tokens(line)):
            docs_by_node[get_leaf_key(line), node].add(row)

    def extract_templates(line: str) -> list[tuple]:
        token_support = [
            (node[1], len(docs_by_node[get_leaf_key(line), node]))
            for node in enumerate(mask_tokens(line))
        ]
        unmasked_support = sorted(
            (n for token, n in token_support if token is not None), reverse=True
        )
        core_support = (
            unmasked_support[math.ceil(0.6 * len(unmasked_support)) - 1]
            if unmasked_support
            else 0
        )
        if core_support < min_documents:
            return [tuple(split_words(line))]
        thresholds = (min_documents, max(min_documents, core_support / 2))
        return [
            tuple(token if n >= min_support else None for token, n in token_support)
            for min_support in thresholds
        ]

    def is_boilerplate(line: str) -> bool:
        is_long_duplicate = (
            len(split_words(line)) >= 13
            and len(docs_by_line[tuple(split_words(line))]) >= 2
        )
        return is_long_duplicate or any(
            len(docs_by_template[template]) >= min_documents
            for template in extract_templates(line)
        )

    for row, line in lines:
        for template in extract_templates(line):
            docs_by_template[template].add(row)
    results = []
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in doc_lines
            if not split_words(line) or not is_boilerplate(line)
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return results


def find_high_confidence_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        doubled = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(number - 9 * (number > 9) for number in doubled) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in detectors.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if detectors[kind][1](match[0])
        ),
        key=lambda span: span[1],
    )


def rule_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class Alignment:
    """Encodes whole texts with both tokenizers and aligns the tokens on shared end offsets."""

    def __init__(self, a_path: str, b_path: str):
        self.a = tokenizers.Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)

    def _b_bytes(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        b_ids = self.b.encode(text or "")
        if not text or b"".join(map(self._b_bytes, b_ids)) != f" {text}".encode():
            return []
        # Byte-level tokens have one character per byte and can represent any text losslessly.
        a_encoding = self.a.encode(f" {text}", add_special_tokens=False)
        a_ids = a_encoding.ids
        a_index = {
            end: i
            for i, end in enumerate(accumulate(map(len, a_encoding.tokens), initial=0))
        }
        b_index = {
            end: i
            for i, end in enumerate(
                accumulate((len(self._b_bytes(n)) for n in b_ids), initial=0)
            )
        }
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        return [
            (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
            for start, end in spans
        ]

    def rows(self, rows: list[tuple]) -> list[tuple]:
        """Return (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, notation) for each row."""
        groups_per_doc = [self.groups(row[1]) for row in rows]
        links_per_doc = [Counter() for _ in rows]
        for groups, links in zip(groups_per_doc, links_per_doc):
            for group in groups:
                links.update(
                    {
                        (a, b): m * n
                        for (a, m), (b, n) in product(
                            *(Counter(ids).items() for ids in group)
                        )
                    }
                )
        counts = Counter(pair for links in links_per_doc for pair in links)
        max_counts = Counter()
        for (a, _), count in counts.items():
            max_counts[a] = max(max_counts[a], count)
        return [
            (
                row[0],
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                links.total(),
                sum(
                    n
                    for pair, n in links.items()
                    if counts[pair] == max_counts[pair[0]]
                ),
                sum(n * counts[pair] for pair, n in links.items()),
                ";".join(
                    "|".join(",".join(map(str, ids)) for ids in group)
                    for group in groups
                ),
            )
            for row, groups, links in zip(rows, groups_per_doc, links_per_doc)
        ]


def rank_documents(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Score all item-document pairs with BM25 and return each item's top `k` as (item_id, rank, doc_id, score)."""

    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    corpus = [
        (doc_id, count_terms(text)) for doc_id, text, *_ in docs if count_terms(text)
    ]
    n_docs = len(corpus)
    total_length = sum(doc_terms.total() for _, doc_terms in corpus)
    doc_freqs = Counter(term for _, doc_terms in corpus for term in doc_terms)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 10 + 90 * doc_terms.total() * n_docs // total_length
        return sum(
            idf[term]
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + 8 * length_norm))
            for term in query_terms
            if term in doc_terms
        )

    ranked = []
    for item_id, text in items:
        scores = sorted(
            (-score(count_terms(text), doc_terms), doc_id is None, doc_id or 0, doc_id)
            for doc_id, doc_terms in corpus
        )
        ranked += [
            (item_id, i + 1, hit[3], -hit[0])
            for i, hit in enumerate(scores[:k])
            if hit[0]
        ]
    return ranked


def main_text(blocks: list, tree: tuple | bool) -> str:
    """Extract a page's main text by computing each block's features and classifying it with the decision tree."""

    def count_words(min_marking: int) -> int:
        return sum(
            block.words
            for block in blocks
            if block.hint < 2 and block.marking >= min_marking
        )

    marking_threshold = next(
        (
            marking
            for marking in (3, 2, 1)
            if count_words(marking) > 0.1 * count_words(0)
        ),
        0,
    )
    content = []
    for previous_block, block, next_block in zip(
        [None, *blocks], blocks, [*blocks[1:], None]
    ):
        region_features = {
            "inside": 0 < marking_threshold <= block.marking,
            "outside": block.marking < marking_threshold,
        }
        features = (
            block._asdict()
            | region_features
            | {"central": 0 if marking_threshold else block.central}
        )
        for (side, adjacent_block), name in product(
            (("previous", previous_block), ("next", next_block)),
            ("words", "link_density"),
        ):
            features[f"{side}_{name}"] = getattr(adjacent_block, name, 0)
        node = tree
        while not isinstance(node, bool):
            node = (
                node.at_most if features[node.feature] <= node.threshold else node.above
            )
        content += [block.text] * node
    return "\n".join(content)


def contains_item(
    text: str,
    item: str,
    width: int = 8,
    min_windows: int = 6,
    min_consistency: float = 0.6,
) -> bool:
    """Return whether `text` contains a verbatim or templated match for `item`, trying every alignment.

    Both inputs must consist of space-separated plain words, numbers and single-word capitalised names.
    """

    def extract_windows(tokens: list[str]) -> list[tuple]:
        return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]

    def mask_tokens(tokens: list[str]) -> list[str]:
        return [
            "#" if token.isdigit() else "@" if token.istitle() else token
            for token in tokens
        ]

    item_tokens = item.split()
    text_tokens = text.split()
    width = min(width, len(item_tokens))
    verbatim = set(extract_windows(item_tokens))
    item_windows = extract_windows(mask_tokens(item_tokens))
    text_windows = extract_windows(mask_tokens(text_tokens))
    if len(verbatim.intersection(extract_windows(text_tokens))) >= min(
        min_windows, len(verbatim)
    ):
        return True
    positions, accepted = {
        item_windows.index(window)
        for window in item_windows
        if set(window) - {"#", "@"}
    }, set()
    for shift in range(-len(item_tokens), len(text_tokens)):
        matched = {
            i
            for i in positions
            if 0 <= i + shift < len(text_windows)
            and item_windows[i] == text_windows[i + shift]
        }
        slots = {
            i: {
                i + offset
                for offset, token in enumerate(item_windows[i])
                if token in "#@"
            }
            for i in matched
        }
        pairs = [
            (item_tokens[slot], text_tokens[slot + shift])
            for slot in set().union(*slots.values())
        ]
        n_repeats = len(pairs) - len({original for original, _ in pairs})
        n_consistent = len(pairs) - len(set(pairs))
        is_anchored = any(
            2 * len(window_slots) <= width for window_slots in slots.values()
        )
        if n_consistent >= min_consistency * n_repeats and (
            matched == positions or is_anchored
        ):
            accepted |= matched
    return bool(positions) and len(accepted) >= min(min_windows, len(positions))


def closest_prefix_sum(sizes: list[int], target: float) -> int:
    """Return the prefix sum of `sizes` closest to `target`, preferring the larger sum on a tie."""
    return min(
        accumulate(sizes, initial=0), key=lambda total: (abs(total - target), -total)
    )


def packed_bins(vectors: list[tuple], n_bins: int, weights: tuple) -> list[int]:
    """Return the bin assigned to each vector by a single greedy bin-packing pass over all vectors."""
    capacities = [sum(loads) / n_bins for loads in zip(*vectors)]
    normalized = [
        [load / capacity for load, capacity in zip(vector, capacities)]
        for vector in vectors
    ]

    def weighted_dot(u: list[float], v: list[float]) -> float:
        return sum(weight * a * b for weight, a, b in zip(weights, u, v))

    remaining = [[1.0] * len(capacities) for _ in range(n_bins)]
    assignments = {}
    for i in sorted(
        range(len(vectors)), key=lambda i: -weighted_dot(normalized[i], normalized[i])
    ):
        assignments[i] = best_bin = max(
            range(n_bins),
            key=lambda bin_id: weighted_dot(remaining[bin_id], normalized[i]),
        )
        remaining[best_bin] = [
            max(capacity - share, -0.25)
            for capacity, share in zip(remaining[best_bin], normalized[i])
        ]
    return [assignments[i] for i in range(len(vectors))]
