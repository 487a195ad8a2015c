"""Parse an HTML page into a flat list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories: inline, void (no end tag), non-text, and implicitly closed by a sibling.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
_WITHIN_BLOCK = _INLINE | _NON_TEXT_TAGS
_HEADINGS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
# Layout container tags, and the fraction of a page's non-link words above which a container is central.
_BOXES = frozenset("article div main td".split())
_CENTRAL_SHARE = 0.55

# How strongly the markup suggests that an element is boilerplate rather than main content.
NO_HINT, WEAK_HINT, STRONG_HINT = range(3)
# Tags, roles, and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header legal login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe tags "
    "toolbar topbar widget".split()
)
# Neutral tokens in a name. Any other extra token, as in "legal-history", downgrades the name to a weak hint.
_FILLER_WORDS = frozenset(
    "area bar block bottom box buttons container form item left links list posts right section site slot thread top "
    "unit user wrap wrapper".split()
)
# Main-content indicators: tags with their confidence scores, and name tokens, which score 1.
_CONTENT_TAGS = {"main": 2, "article": 3}
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# Class names such as "has-sidebar" describe the page layout rather than the element itself.
_LAYOUT_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TextBlock(NamedTuple):
    """Text between two block-level tags.

    `hint` is the strength of the markup's boilerplate signal, and `marking` is its main-content score, from 0 to 3.
    `heading` is 2 for h1 and 1 for other headings. If one container holds most of the page's non-link words,
    `central` is 1 for the range of blocks it spans and -1 elsewhere. It is always -1 for blocks with a strong hint.
    """

    text: str
    words: int
    link_density: float
    marking: int
    heading: int
    hint: int = NO_HINT
    central: int = 0


@dataclass(eq=False)
class _Zone:
    """The page root or an element with a boilerplate hint, excluding any nested zones."""

    outer: _Zone | None = None
    hint: int = NO_HINT
    doubt: float = 0
    prose: float = 0
    titled: bool = False
    marked: bool = False


class _Scope(NamedTuple):
    """Parser state inside an open element. `inset` flags inline boilerplate within a block."""

    zone: _Zone
    tag: str = ""
    unseen: bool = False
    link: bool = False
    inset: bool = False
    marking: int = 0
    heading: int = 0
    block_tag: str = ""
    box: object = None


def flatten(html: str) -> list[TextBlock]:
    """Return visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Append a comment to terminate any truncated tag or comment, which would otherwise be parsed as text.
    parser.feed(f"{html}<!--'\"-->")
    parser.close()
    parser.end_block()
    hints = _resolve_hints(parser.zones)
    blocks = [
        block._replace(hint=hints[scope.zone])
        for block, scope in zip(parser.blocks, parser.scopes, strict=True)
    ]
    return _with_centrality(blocks, [scope.box for scope in parser.scopes])


def _resolve_hints(zones: list[_Zone]) -> dict[_Zone, int]:
    """Return each zone's strongest own or inherited hint, ignoring hints on the main-content zone and its ancestors.

    The main-content zone has the highest score: one point each for an h1, content markup and the most non-link words,
    minus its `doubt` penalty.
    """
    max_prose = max(zone.prose for zone in zones)

    def score_zone(zone: _Zone) -> float:
        return (zone.titled + zone.marked + (zone.prose == max_prose)) * (
            zone.prose > 0
        ) - zone.doubt

    hints, wrapper = {}, max(zones, key=score_zone)
    while wrapper:
        hints[wrapper], wrapper = NO_HINT, wrapper.outer
    for zone in zones[1:]:
        hints.setdefault(zone, max(zone.hint, hints[zone.outer]))
    return hints


def _with_centrality(
    blocks: list[TextBlock], containers: list[object]
) -> list[TextBlock]:
    word_counts = Counter()
    for block, container in zip(blocks, containers, strict=True):
        word_counts[container] += (
            block.words * (1 - block.link_density) * (block.hint < STRONG_HINT)
        )
    threshold = _CENTRAL_SHARE * word_counts.total()
    central_indices = [
        i
        for i, container in enumerate(containers)
        if word_counts[container] > threshold
    ]

    def get_centrality(i: int) -> int:
        if blocks[i].hint == STRONG_HINT:
            return -1
        return (
            0
            if len(central_indices) < 2
            else 1 if central_indices[0] <= i <= central_indices[-1] else -1
        )

    return [block._replace(central=get_centrality(i)) for i, block in enumerate(blocks)]


def _classify_attributes(attributes: dict[str, str | None]) -> tuple[int, int]:
    """Return the boilerplate hint and content score implied by an element's class, id, role and itemprop."""
    names = _LAYOUT_NAME.sub(
        "",
        " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        ),
    )
    hint, content_score = NO_HINT, 0
    for name in names.split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words & _BOILERPLATE_WORDS:
            hint = max(
                hint,
                (
                    WEAK_HINT
                    if words - _BOILERPLATE_WORDS - _FILLER_WORDS
                    else STRONG_HINT
                ),
            )
        elif words & _CONTENT_WORDS:
            content_score = 1
    return hint, content_score


class _BlockParser(HTMLParser):
    """Collects text blocks and their scopes, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self):
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.scopes: list[_Scope] = []
        self.zones = [_Zone()]
        self._stack = [_Scope(self.zones[0])]
        self._open = Counter()
        self._runs: list[tuple[str, _Scope]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        enclosing_tag = self._stack[-1].block_tag
        if tag == "a" or (tag == enclosing_tag and tag in _OPTIONAL_END_TAGS):
            self._close(tag)
        elif enclosing_tag == "p" and tag != "br" and tag not in _WITHIN_BLOCK:
            self._close(enclosing_tag)
        if self._breaks_block(tag):
            self.end_block()
        if tag not in _VOID:
            self._stack.append(self._enter(self._stack[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if self._breaks_block(tag):
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._runs.append((data, self._stack[-1]))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        """Flush the current block, dropping inline boilerplate. The block uses the scope of its longest text run."""
        runs, self._runs = self._runs, []
        if not (non_blank_runs := [run for run in runs if run[0].strip()]):
            return
        if not all(scope.inset for _, scope in non_blank_runs):
            runs = [run for run in runs if not run[1].inset]
        words = "".join(text for text, _ in runs).split()
        n_linked = min(
            sum(len(text.split()) for text, scope in runs if scope.link), len(words)
        )
        scope = max(runs, key=lambda run: len(run[0].strip()))[1]
        self.blocks.append(
            TextBlock(
                " ".join(words),
                len(words),
                n_linked / len(words),
                scope.marking,
                scope.heading,
            )
        )
        self.scopes.append(scope)
        scope.zone.prose += len(words) - n_linked
        scope.zone.titled |= scope.heading == _HEADINGS["h1"]
        scope.zone.marked |= scope.marking > 0

    def _enter(
        self, parent: _Scope, tag: str, attributes: dict[str, str | None]
    ) -> _Scope:
        hint, content_score, hidden = NO_HINT, 0, False
        if attributes and tag not in ("html", "body"):
            hint, content_score = _classify_attributes(attributes)
            hidden = "hidden" in attributes or bool(
                _HIDING_STYLE.search(attributes.get("style") or "")
            )
        if tag in _BOILERPLATE_TAGS:
            hint = max(
                hint, WEAK_HINT if tag == "header" and parent.marking else STRONG_HINT
            )
        zone = parent.zone
        if hint and tag != "main":
            # Sites often wrap a whole page in a form, or in an element with a name like "content-sidebar-wrap".
            penalty = 0.5 if hint == WEAK_HINT else 1.5 if tag == "form" else 2.5
            self.zones.append(zone := _Zone(zone, hint, max(penalty, zone.doubt)))
        return _Scope(
            zone,
            tag,
            parent.unseen or hidden or tag in _NON_TEXT_TAGS,
            parent.link or (tag == "a" and "href" in attributes),
            tag in _INLINE and (parent.inset or hint == STRONG_HINT),
            max(_CONTENT_TAGS.get(tag, content_score), parent.marking),
            _HEADINGS.get(tag, parent.heading),
            parent.block_tag if tag in _INLINE else tag,
            object() if tag in _BOXES else parent.box,
        )

    def _breaks_block(self, tag: str) -> bool:
        return tag not in _WITHIN_BLOCK and not self._stack[-1].unseen

    def _close(self, tag: str) -> None:
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break
