"""Detect personal data (PII) by format, along with identifier-like tokens that may also be PII."""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# PII kinds detected by format, in the order used to list spans with the same start offset.
BASE_KINDS = ("email", "ip", "card", "phone")

MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARS = 64
# Above this many patterns, prefiltering on their words is slower than scanning the text word by word.
_MOST_SCREENED_PATTERNS = 256

# These regexes all run in linear time, even on very long runs of letters or digits.
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Thai and East Asian scripts can adjoin a Latin word without a space, so they form separate tokens.
_UNSPACED_SCRIPTS = r"\u0e00-\u0eff\u2e80-\ud7af"
_LETTER = rf"[^\W_{_UNSPACED_SCRIPTS}]"
_LETTERS = rf"(?:{_LETTER}++[\u0300-\u036f]*+)++"
_WORD = re.compile(
    rf"@?{_LETTERS}(?:(?:_++|[-.@/+]){_LETTERS})*+|@?(?:(?=\w)[{_UNSPACED_SCRIPTS}])++"
)
_NUMBER = rf"(?:\(\d++\)|\d++(?!{_LETTER}))"
_DIGIT_GROUPS = re.compile(rf"(?<!{_LETTER})\+?{_NUMBER}(?:[ ./-]?{_NUMBER})++")
_IDENTIFYING = re.compile(r"[\d@._]")
_NUMERIC = re.compile(r"[\d@]")

# RE2 pattern that matches every text in which `find_mentions` finds a mention.
MENTION_PREFILTER_PATTERN = r"[\p{Nd}@]|[._][\pL\pN]"


class Mention(NamedTuple):
    """A text span in code points. `kind` is None if it can only be inferred from context."""

    kind: str | None
    start: int
    end: int


def find_mentions(text: str) -> list[Mention]:
    """Return spans of `BASE_KINDS`, plus other digit groups and words containing a digit or @._."""
    mentions = [Mention("email", *span) for span in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card_number),
        ("phone", _PHONE, _is_phone_number),
    ):
        matches = pattern.finditer(text)
        mentions += [
            Mention(kind, *match.span()) for match in matches if is_valid(match[0])
        ]
    covered = _build_coverage_mask(text, mentions)
    candidates = (
        match for regex in (_WORD, _DIGIT_GROUPS) for match in regex.finditer(text)
    )
    spans = {match.span() for match in candidates if _is_distinctive(match[0])}
    return mentions + [
        Mention(None, *span) for span in sorted(spans) if covered.find(1, *span) < 0
    ]


class SlotMatcher:
    """Finds values that fill a context pattern's slot but are too plain or short for `find_mentions`."""

    def __init__(self, patterns: Iterable[str]):
        self._patterns = frozenset(patterns)
        self._windows = {tuple(pattern.split()) for pattern in self._patterns}
        self._needed = {
            frozenset(map(_fold_case, window)) - {"<>", "#"} for window in self._windows
        }

    def fillers(self, text: str) -> Iterator[tuple[Mention, list[str]]]:
        """Yield each word or digit group that fills a slot, with the patterns it matches."""
        for offset, line in self._lines(text):
            spans = set(self._words(line))
            if has_numbers := _NUMERIC.search(line):
                spans.update(match.span() for match in _DIGIT_GROUPS.finditer(line))
            covered = _build_coverage_mask(
                line, find_mentions(line) if spans and has_numbers else []
            )
            for start, end in spans:
                if covered.find(1, start, end) < 0 and not _is_distinctive(
                    line[start:end]
                ):
                    mention = Mention(None, offset + start, offset + end)
                    if matched_patterns := self._patterns.intersection(
                        extract_context_patterns(text, mention)
                    ):
                        yield mention, sorted(matched_patterns)

    def _lines(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield (offset, line) pairs. The prefilter keeps only lines with all words of some pattern."""
        use_prefilter = len(self._needed) <= _MOST_SCREENED_PATTERNS
        word_sets = (
            _filter_present_word_sets(self._needed, text)
            if use_prefilter
            else self._needed
        )
        offset = 0
        for line in text.split("\n") if word_sets else ():
            if not use_prefilter or _filter_present_word_sets(word_sets, line):
                yield offset, line
            offset += len(line) + 1

    def _words(self, line: str) -> Iterator[tuple[int, int]]:
        """Yield spans of words whose context matches a pattern. Attached punctuation is context too."""
        context = ["", "", *_context_words(line), "", ""]
        end = 0
        for i, token in enumerate(line.split()):
            start = line.find(token, end)
            end = start + len(token)
            if token.isalpha() and token.isascii():
                if self._fits(*context[i : i + 5]):
                    yield start, end
                continue
            for match in _WORD.finditer(token):
                word_start, word_end = match.span()
                before = context[i : i + 2]
                after = context[i + 3 : i + 5]
                if word_start:
                    before += _context_words(
                        token[max(word_start - _CONTEXT_CHARS, 0) : word_start]
                    )
                if word_end < len(token):
                    after = (
                        _context_words(token[word_end : word_end + _CONTEXT_CHARS])
                        + after
                    )
                if self._fits(before[-2], before[-1], match[0], after[0], after[1]):
                    yield start + word_start, start + word_end

    def _fits(
        self, far_left: str, left: str, _filler: str, right: str, far_right: str
    ) -> bool:
        return not self._windows.isdisjoint(
            (
                (left, "<>"),
                (far_left, left, "<>"),
                (left, "<>", right),
                ("<>", right, far_right),
            )
        )


def extract_context_patterns(text: str, mention: Mention) -> list[str]:
    """Return the word windows around a mention on its line, with <> in its place and # for numbers."""
    before = text[max(mention.start - _CONTEXT_CHARS, 0) : mention.start].rpartition(
        "\n"
    )[2]
    after = text[mention.end : mention.end + _CONTEXT_CHARS].partition("\n")[0]
    before, after = _context_words(before), _context_words(after)
    windows = (
        before[len(before) - n_left :] + ["<>"] + after[:n_right]
        for n_left, n_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_left <= len(before) and n_right <= len(after)
    )
    patterns = map(" ".join, windows)
    return [pattern for pattern in patterns if any(map(str.isalpha, pattern))]


def _fold_case(text: str) -> str:
    """Lowercase `text` and normalize the Greek final sigma, which depends on where text is sliced."""
    return text.lower().replace("ς", "σ")


def _filter_present_word_sets(
    word_sets: Iterable[frozenset[str]], text: str
) -> list[frozenset[str]]:
    text_contains = _fold_case(text).__contains__
    return [words for words in word_sets if all(map(text_contains, words))]


def _context_words(text: str) -> list[str]:
    words = text.lower().split()
    if not _NUMERIC.search(text):
        return words
    return ["#" if _NUMERIC.search(word) else word for word in words]


def _is_distinctive(value: str) -> bool:
    return len(value) >= MIN_IDENTIFIER_LENGTH and bool(_IDENTIFYING.search(value))


def _build_coverage_mask(text: str, mentions: list[Mention]) -> bytearray:
    mask = bytearray(len(text))
    for _, start, end in mentions:
        mask[start:end] = b"\1" * (end - start)
    return mask


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan back over the local part, stopping at the previous address."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in value.split("."))


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
