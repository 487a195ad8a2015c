"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    get,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfwise.functions.arrays import bind
from shelfwise.llm.rows import (
    WORD_PATTERN,
    struct_of,
    text_or_empty,
    with_struct_fields,
)

# The commonest function words of each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se un una y",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
}
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


class Threshold(NamedTuple):
    """A document fails if `measure` is below `least` or above `most`. With `languages`, only those are judged."""

    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] = ()


THRESHOLDS = (
    Threshold("n_words", least=20),
    Threshold("repeat_word_ratio", most=0.3),
    Threshold("mean_word_length", least=2.5, most=12),
    Threshold("symbol_ratio", most=0.1),
    Threshold("stop_word_ratio", least=0.02, languages=tuple(STOP_WORDS)),
    Threshold("dup_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)
# Each ratio, by the counts that it divides.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_quality_rules(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Add the counts of each whole text, the measures by which it `failed`, and whether it is `kept`.

    A measure is a count or one of `RATIOS`. The counts are n_words, word_chars, n_symbols, n_stop_words,
    n_repeat_words (the words in runs of eight that the text has twice), n_lines (those with a word), n_dup_lines
    (equal to an earlier one), n_bullet_lines and n_ellipsis_lines. A value equal to its threshold passes.

    A null or blank text has all counts zero and no ratios, and so fails by its counts alone. A null `lang` is
    exempt from thresholds that name languages.
    """

    def judged(counts: Column) -> Column:
        failed = array_compact(
            array(
                *(
                    when(_violates_rule(rule, counts), rule.measure)
                    for rule in thresholds
                )
            )
        )
        failed = failed.cast("array<string>")
        return counts.withField("failed", failed).withField("kept", size(failed) == 0)

    text = text_or_empty()
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counted = bind(
        all_words,
        lambda words: bind(all_lines, lambda lines: _text_counts(text, words, lines)),
    )
    return with_struct_fields(docs, bind(counted, judged))


def _violates_rule(rule: Threshold, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = try_divide(*(counts[name] for name in RATIOS[rule.measure]))
    else:
        value = counts[rule.measure]
    outside = (value < lit(rule.least)) | (value > lit(rule.most))
    return outside & col("lang").isin(*rule.languages) if rule.languages else outside


def _text_counts(text: Column, words: Column, lines: Column) -> Column:
    stop_words = {
        form(word)
        for word in " ".join(STOP_WORDS.values()).split()
        for form in (str.lower, str.title)
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(*sorted(stop_words)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(
                lines, lambda line: ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
            )
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return struct_of({name: count.cast("bigint") for name, count in counts.items()})


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that occur twice. Windows are compared by 64-bit hashes."""

    def starts_of_repeats(ranked: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return (get(ranked, at - 1)["hash"] == window["hash"]) | (
                get(ranked, at + 1)["hash"] == window["hash"]
            )

        return sort_array(F.filter(ranked, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, at: F.least(start - get(starts, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        ranked = sort_array(
            transform(hashes, lambda value, at: struct_of({"hash": value, "start": at}))
        )
        any_repeat = size(array_distinct(hashes)) < size(hashes)
        return when(
            any_repeat, bind(bind(ranked, starts_of_repeats), covered)
        ).otherwise(0)

    def windows(hashed: Column) -> Column:
        starts = sequence(lit(1), size(hashed) - (REPEAT_WINDOW - 1))
        return transform(
            starts, lambda start: xxhash64(F.slice(hashed, start, REPEAT_WINDOW))
        )

    word_hashes = transform(words, lambda word: xxhash64(word))
    return when(
        size(words) > REPEAT_WINDOW, bind(bind(word_hashes, windows), count)
    ).otherwise(0)
