"""Tests for PII detection against reference regexes, and for context-based discovery.

All addresses, numbers and identifiers in this module are synthetic.
"""

import random
import re
from collections import Counter
from unittest.mock import patch

from tests.llm.samples import make_corpus, sample_docs, tally
from wardwatch.llm.mentions import BASE_KINDS, SlotMatcher, find_mentions
from wardwatch.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        int(c) for n, digit in enumerate(digits[::-1]) for c in str(digit * (1 + n % 2))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_base_kinds_match_reference_on_fuzzed_strings():
    rng, kind_counts = random.Random(1), Counter()
    parts = [
        *"a@._+- (é7",
        "@b.c",
        "1.",
        "0255.",
        "256",
        "1.2.3",
        "4111 1111",
        "+1 234",
        "567",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        expected = find_reference_spans(text)
        assert {mention for mention in find_mentions(text) if mention.kind} == set(
            expected
        )
        kind_counts.update(kind for kind, _, _ in expected)
    assert min(kind_counts[kind] for kind in BASE_KINDS) > 20


def test_long_character_runs_are_not_flagged_as_pii():
    for text in (
        "a" * 10**6 + "@",
        "1" * 10**6,
        "+" + "1 " * 10**5,
        "1.1.1." + "9" * 10**5,
    ):
        assert not [mention for mention in find_mentions(text) if mention.kind]


def test_sample_and_edge_case_docs_match_reference(spark, sample_dir):
    docs = (
        sample_docs(sample_dir)
        + [(None, "😀 ann@example.org"), (1, "at 192.0.2.1")] * 2
    )
    rows = find_personal_data(make_corpus(spark, docs)).collect()
    actual = Counter(
        (doc_id, tuple(tuple(span) for span in spans if span.kind in BASE_KINDS))
        for doc_id, spans in rows
    )
    assert actual == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in docs
    )


def test_bootstrapping_propagates_only_through_reliable_patterns(spark):
    redactions = {"Call +4111111111119 today": "Call [PHONE] today", None: None}
    for n in range(200):
        redactions[f"Reach me at user{n}@example.org soon"] = "Reach me at [EMAIL] soon"
        redactions[f"Ordered part PX-{n:04} twice"] = f"Ordered part PX-{n:04} twice"
    for n in range(30):
        redactions[f"Reach me at handle_{n} soon"] = "Reach me at [IDENTIFIER] soon"
        redactions[f"Signed in as handle_{n}"] = "Signed in as [IDENTIFIER]"
    redactions |= {
        "Ordered part 192.0.2.7 twice": "Ordered part [IP] twice",
        "Signed in as badge77x": "Signed in as [IDENTIFIER]",
        "Who is badge77x?": "Who is [IDENTIFIER]?",
    }
    docs_df = make_corpus(spark, enumerate(redactions))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (n, text, text and len(text)) for n, text in enumerate(redactions.values())
    ]
    assert tally(redacted_df, "doc_id", "text", "n_chars") == Counter(expected)

    single_iteration_spans = dict(
        find_personal_data(docs_df, BootstrapConfig(max_turns=1)).collect()
    )
    assert not single_iteration_spans[len(redactions) - 1]


def test_reliable_pattern_redacts_any_slot_value(spark):
    # The handles and numbers are synthetic.
    distinctive_values = (
        "555 123 4567",
        "(555) 123-4567",
        "john.smith",
        "@johnsmith",
        "jörg_müller",
    )
    redactions = {f"Ping user{n}@example.org": "Ping [EMAIL]" for n in range(100)}
    for value in (*distinctive_values, "johnsmith", "jo7", "山田"):
        redactions[f"Hello\nPing {value}"] = "Hello\nPing [IDENTIFIER]"
    redactions |= {
        f"Who is {value}?": "Who is [IDENTIFIER]?" for value in distinctive_values
    }
    redactions |= {f"to:user{n}@example.org": "to:[EMAIL]" for n in range(20)}
    redactions["to:johnsmith,"] = "to:[IDENTIFIER],"
    redactions |= {f"Look at 192.0.2.{n}": "Look at [IP]" for n in range(10)}
    unchanged_texts = [
        None,
        "The johnsmith method",
        *(f"Look at {'o' * n}ne" for n in range(1, 11)),
    ]
    redactions |= dict(zip(unchanged_texts, unchanged_texts))
    redacted_df = redact_personal_data(make_corpus(spark, enumerate(redactions)))
    assert tally(redacted_df, "doc_id", "text") == Counter(
        enumerate(redactions.values())
    )


def test_empty_corpus(spark):
    assert find_personal_data(make_corpus(spark, [])).count() == 0


def test_slot_matcher_prefilters_lines_by_pattern_words():
    matcher = SlotMatcher(["me at <>", "# <> today", "οδος <>"])
    matching_lines = [
        "Reach ME at:\tnoon or me at home",
        "room 12 anna today",
        "ΟΔΟΣ Ermou",
    ]
    text = "\n".join(
        line
        for matching_line in matching_lines
        for line in ["nothing here"] * 50 + [matching_line]
    )
    with patch.object(matcher, "_words", wraps=matcher._words) as words_spy:
        matches = sorted(matcher.fillers(text))
    assert [call.args[0] for call in words_spy.call_args_list] == matching_lines
    assert [text[start:end] for (_, start, end), _ in matches] == [
        "home",
        "anna",
        "Ermou",
    ]
    with patch("wardwatch.llm.mentions._MOST_SCREENED_PATTERNS", 0):
        assert sorted(matcher.fillers(text)) == matches
