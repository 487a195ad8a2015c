"""Convert texts to templates by replacing numbers, names, units and pronouns with typed placeholders."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm import ragged
from shelfwise.llm.hashing import hash_ranges, mix

LITERAL, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English number words and units of measure. A word counts as a unit only when it directly follows a number.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen"
)
UNIT_WORDS = (
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard "
    "yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs ml l liter "
    "liters litre litres gallon gallons cup cups second seconds minute minutes min hour hours h day days week weeks "
    "month months year years cent cents dollar dollars euro euros yen percent degree degrees mph kph"
)
# Stop words that are never treated as names, even when capitalised, because they often start a sentence.
COMMON_WORDS = (
    "a after all an and are as at before but by calculate can did do does each every find for from how i if in is it "
    "its of on so that the then there these this to was we what when where which who why with you"
)
# Inflected forms of the pronouns that vary with the name they refer to.
PRONOUNS = (
    "he him his himself",
    "she her hers herself",
    "they them their theirs themselves",
)

# Character classes. A link (space or hyphen) joins the words of a name or number. Each ideograph is its own token.
_OTHER, _LINK, _SEPARATOR, _DIGIT, _LOWER, _UPPER, _IDEOGRAPH = range(7)


class Template(NamedTuple):
    """Tokens in which placeholders of the same kind share a symbol. `slots` holds their values, or 0 for literals."""

    symbols: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray


class Tokens(NamedTuple):
    """The hash and kind of each lowercased token, and the offsets of each text's tokens.

    `stems` maps all forms of a pronoun to one hash. `unlisted` flags out-of-lexicon words, which may be names, and
    `linked` flags tokens that may continue the preceding name or number.
    """

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray
    stems: np.ndarray
    unlisted: np.ndarray
    linked: np.ndarray

    def verbatim(self) -> Template:
        """Return a template that treats every token as a literal."""
        return Template(self.values, np.zeros_like(self.values), self.offsets)

    def template(self, is_name: np.ndarray | None = None) -> Template:
        """Build a template, merging multiword names and numbers into one slot. `is_name` overrides name detection."""
        kinds = (
            self.kinds
            if is_name is None
            else np.where(self.unlisted, is_name * np.uint8(NAME), self.kinds)
        )
        is_continuation = (
            self.linked
            & (kinds == np.roll(kinds, 1))
            & ((kinds == NAME) | (kinds == NUMBER))
        )
        boundaries = np.flatnonzero(np.append(~is_continuation, True))
        values = ragged.segment_sums(self.stems, boundaries)
        kinds = kinds[boundaries[:-1]]
        slots = values * (kinds != LITERAL)
        placeholders = mix(np.arange(PRONOUN + 1, dtype=np.uint64))
        # Invert the bits so that template literals do not collide with the verbatim hashes of the same words.
        return Template(
            ~(values - slots + placeholders.take(kinds)),
            slots,
            np.searchsorted(boundaries, self.offsets),
        )


def canonicalise(texts: pa.Array) -> Tokens:
    """Tokenise texts into words and numbers, dropping punctuation, and classify each as a literal or placeholder.

    A number is a number word or a run of digits, optionally separated by periods or commas. A name is any
    capitalised word that is not in the word lists above.
    """
    hashes, classes, offsets, is_linked = _tokenise(texts.to_pylist())
    lexicon, _, list_offsets, _ = _tokenise(
        [NUMBER_WORDS, UNIT_WORDS, COMMON_WORDS, *PRONOUNS]
    )
    lexicon_indices = (
        pc.index_in(pa.array(hashes), pa.array(lexicon)).fill_null(-1).to_numpy()
    )
    list_ids = np.append(ragged.segment_ids(list_offsets), -1).take(lexicon_indices)
    lexicon_kinds = np.array(
        [NUMBER, UNIT, LITERAL, *[PRONOUN] * len(PRONOUNS), LITERAL], np.uint8
    ).take(list_ids)
    is_number = (classes == _DIGIT) | (lexicon_kinds == NUMBER)
    follows_number = np.concatenate(([False], is_number))
    follows_number[offsets] = False

    is_unlisted = (list_ids < 0) & ~is_number
    stems = hashes.copy()
    kinds = lexicon_kinds * ((lexicon_kinds != UNIT) | follows_number[:-1])
    kinds[is_unlisted & (classes == _UPPER)] = NAME
    kinds[is_number] = NUMBER
    stems[kinds == PRONOUN] = lexicon[list_offsets[list_ids[kinds == PRONOUN]]]
    return Tokens(
        hashes, kinds, offsets, stems, is_unlisted, is_linked & (classes != _DIGIT)
    )


def _tokenise(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, first-character classes, per-text offsets and a mask of linked tokens.

    A token is linked if it follows the previous token directly or after a single space or hyphen.
    """
    offsets = ragged.offsets_of(np.array([len(text) + 1 for text in texts], np.int64))
    code_points = np.frombuffer(
        "".join(f"{text}\n" for text in texts).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    class_table, lowercase_table = _character_tables(code_points)
    classes = class_table.take(code_points)
    is_numeric = classes == _DIGIT
    is_numeric[1:-1] |= (classes[1:-1] == _SEPARATOR) & is_numeric[:-2] & is_numeric[2:]
    is_ideograph = classes == _IDEOGRAPH
    boundaries = (
        np.flatnonzero(
            (is_numeric[1:] != is_numeric[:-1]) | is_ideograph[1:] | is_ideograph[:-1]
        )
        + 1
    )
    starts, ends = ragged.true_runs(is_numeric | (classes >= _LOWER), boundaries)
    is_linked = np.zeros(len(starts), bool)
    is_linked[1:] = starts[1:] == ends[:-1] + (classes[ends[:-1]] == _LINK)

    lowercase_bytes = np.frombuffer(
        lowercase_table.take(code_points).tobytes().decode("utf-32-le").encode(),
        np.uint8,
    )
    byte_offsets = np.flatnonzero((lowercase_bytes & 0xC0) != 0x80)
    hashes = hash_ranges(lowercase_bytes, byte_offsets[starts], byte_offsets[ends])
    return hashes, classes[starts], np.searchsorted(starts, offsets), is_linked


def _character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables, indexed by code point, for the characters present."""
    present = np.flatnonzero(np.bincount(code_points))
    class_table = np.zeros(present[-1] + 1, np.uint8)
    lowercase_table = np.zeros(present[-1] + 1, np.uint32)
    class_table[present] = [_classify(chr(code_point)) for code_point in present]
    lowercase_table[present] = [
        ord(chr(code_point).lower()[0]) for code_point in present
    ]
    return class_table, lowercase_table


def _classify(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Nd":
        return _DIGIT
    if category[0] not in "LM":
        return (
            _SEPARATOR if character in ".," else _LINK if character in " -" else _OTHER
        )
    if unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return _UPPER if character.isupper() else _LOWER
