"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import levenshtein, lit

from tests.llm.samples import make_corpus, edge_case_docs, generate_text, rank, tally
from wardwatch.llm import line_dedup, steps
from wardwatch.llm.edit_distance import (
    edit_distance_lower_bound,
    with_char_histogram,
    within_budget,
    within_edits,
)
from wardwatch.llm.line_dedup import LineMatch, remove_repeated_lines, repeated_lines
from wardwatch.runtime import create_literal_df


def close(left, right, match):
    max_edits = max(match.edits, max(len(left), len(right)) * match.percent // 100)
    if max_edits < abs(len(left) - len(right)):
        return False
    frontier = {(0, 0)}
    edit_steps = ((1, 1), (0, 1), (1, 0))
    for remaining_edits in range(max_edits, -1, -1):
        furthest = {}
        for i, j in frontier:
            while i < len(left) and j < len(right) and left[i] == right[j]:
                i, j = i + 1, j + 1
            if max(len(left) - i, len(right) - j) <= remaining_edits:
                return True
            furthest[i - j] = max((i, j), furthest.get(i - j, (0, 0)))
        frontier = {
            (i + di, j + dj) for i, j in furthest.values() for di, dj in edit_steps
        }
    return False


def mutate_text(text, num_edits, rng, alphabet="abé😀"):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_dedup(docs, match):
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: rank(doc[0])):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        n_exact = 0
        for line in lines:
            stripped = line.strip(" \t\r\f\v")
            candidates = (
                other
                for other in seen
                if min(len(other), len(stripped)) >= match.min_length
            )
            if stripped and stripped in seen:
                n_exact += 1
            elif not any(close(stripped, other, match) for other in candidates):
                retained_lines.append(line)
            seen.add(stripped)
        n_near = len(lines) - len(retained_lines) - n_exact
        results[doc_id, text] = (
            doc_id,
            len(lines),
            n_exact,
            n_near,
            text and "\n".join(retained_lines),
        )
    return Counter(map(results.get, docs))


@pytest.mark.parametrize("edits", [0, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(80))) for _ in range(1500)]
    pairs = [
        (text, mutate_text(text, rng.randint(0, 2 * edits + 2), rng)) for text in texts
    ]
    pairs = create_literal_df(spark, pairs, "a string, b string")
    predicates = within_edits(pairs.a, pairs.b, edits), levenshtein("a", "b") <= edits
    assert set(tally(pairs.select(*predicates))) == {(True, True), (False, False)}


@pytest.mark.parametrize(
    "match, broadcast_bytes",
    [
        (LineMatch(), steps.BROADCAST_GROUP_BYTES),
        (LineMatch(edits=3, min_length=16), 0),
    ],
)
def test_matches_brute_force_on_near_duplicate_clusters_and_edge_cases(
    spark, monkeypatch, match, broadcast_bytes
):
    monkeypatch.setattr(steps, "BROADCAST_GROUP_BYTES", broadcast_bytes)
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 8)
    rng = random.Random(1)
    originals = [
        generate_text(size, 40)[:size] for size in (10, 31, 33, 48, 63, 64, 96, 150)
    ] + ["ab" * 33]

    def make_line():
        return rng.choice(["", " "]) + mutate_text(
            rng.choice(originals), rng.randint(0, 6), rng
        )

    docs = [
        (
            n,
            f"{make_line()}\r\n\n{make_line()}\n{generate_text(n + 200, 9)}\n{make_line()}",
        )
        for n in range(200)
    ]
    docs += edge_case_docs()
    expected = brute_force_dedup(docs, match)
    assert sum(n_near for _, _, _, n_near, _ in expected) > 50
    assert tally(repeated_lines(make_corpus(spark, docs), match)) == expected


def test_detects_paragraphs_with_few_changed_words(spark):
    # The paragraphs and their mutations are synthetic.
    rng, texts = random.Random(2), []
    for num_words in (40, 90, 300):
        words = generate_text(num_words, num_words).split()
        texts.append(" ".join(words))
        for pos in rng.sample(range(len(words)), num_words // 40):
            words[pos] = "other"
        texts.append(" ".join(words))
    result_df = repeated_lines(make_corpus(spark, enumerate(texts)))
    assert tally(result_df, "doc_id", "n_near") == Counter((n, n % 2) for n in range(6))


def test_edit_budget_is_exact_at_any_length(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CHARS_PER_PASS", 40_000)
    # Synthetic lines with evenly spaced edits, so that as few segments as possible stay intact.
    rng, texts = random.Random(3), []
    for length in (
        32,
        57,
        60,
        63,
        64,
        76,
        125,
        128,
        133,
        250,
        256,
        266,
        505,
        512,
        1020,
        2050,
    ):
        for num_deleted, inserted in ((1, "#"), (0, "#"), (1, "")):
            max_edits = max(2, length // (20 if num_deleted else 19))
            for num_edits in (max_edits, max_edits + 1):
                chars = rng.choices("abcdefghé😀", k=length)
                texts.append("".join(chars))
                for i in range(num_edits, 0, -1):
                    pos = i * length // (num_edits + 1) - 4
                    chars[pos : pos + num_deleted] = inserted
                texts.append("".join(chars))
    docs = list(enumerate(texts))
    expected = brute_force_dedup(docs, LineMatch())
    # Every second pair matches, except the one that deletions shorten below the minimum length.
    assert sum(n_near for _, _, _, n_near, _ in expected) == len(docs) // 4 - 1
    assert tally(repeated_lines(make_corpus(spark, docs))) == expected


def test_drops_emptied_documents_and_splits_long_document_once(spark):
    long_text = "\n".join(map(str, range(5000)))
    docs = [(1, "7"), (2, long_text), (3, " 7\n\n8"), (4, None), (5, " ")]
    deduplicated_df = remove_repeated_lines(make_corpus(spark, docs))
    plan = deduplicated_df._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction(split(" not in plan
    expected = [(1, "7"), (2, long_text.replace("\n7\n", "\n")), (4, None), (5, " ")]
    assert tally(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_corpus_and_uses_no_python_udfs_or_cross_joins(
    spark, monkeypatch
):
    plans = []

    def record_plan(df, step):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return steps.stored(df, step)

    monkeypatch.setattr(line_dedup, "stored", record_plan)
    assert record_plan(repeated_lines(make_corpus(spark, [])), "result").count() == 0
    assert not re.search("Python|Pandas|Arrow|Cross", "".join(plans))


def test_cleans_up_temporary_key_and_pair_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        steps, "work_folder", lambda _, step: f"{tmp_path}/{step}.{uuid.uuid4()}"
    )
    docs = [
        (1, generate_text(1, 40)),
        (2, generate_text(1, 40) + "!"),
        (3, generate_text(1, 40)),
    ]
    assert tally(repeated_lines(make_corpus(spark, docs))) == brute_force_dedup(
        docs, LineMatch()
    )
    remaining_tables = {path.stem for path in tmp_path.iterdir()}
    assert remaining_tables == {"copied-lines", "numbered-lines", "near-lines"}


def test_passes_cover_every_key_once_with_few_length_classes_each():
    sizes = {0: 1, 1: 30, 2: 200, 3: 410, 5: 7}
    passes = list(
        line_dedup._plan_passes({n: size * 2**20 for n, size in sizes.items()})
    )
    assert len(passes) == 16 and sum(map(len, passes)) < 16 + len(sizes)
    for length_class in sizes:
        assert [
            key for pass_keys in passes for key in pass_keys.get(length_class, ())
        ] == list(range(1024))


def test_probes_early_segments_only_within_their_max_shift(spark):
    line_df = create_literal_df(
        spark, [(0, "a" * 100, 100)], "number long, line string, length int"
    )
    starts = sorted(row.start for row in LineMatch().probes(line_df, [1]).collect())
    assert starts == [
        s for n in range(7) for s in range(13 * n, 15 * n + 1) if s + 14 <= 100
    ]


def test_detects_near_duplicates_with_contiguous_edits(spark):
    # Synthetic lines with a run of characters inserted, which shifts later segments as far as possible.
    rng, texts = random.Random(4), []
    for length in (33, 62, 100, 127, 200, 255, 400, 700):
        for pos in (0, 9, length // 3, length // 2, length):
            for extra_edits, order in ((0, 1), (0, -1), (1, 1)):
                line = "".join(rng.choices("abcdefghé😀", k=length))
                inserted = "#" * (max(2, length // 19) + extra_edits)
                texts += [line, line[:pos] + inserted + line[pos:]][::order]
    result_df = repeated_lines(make_corpus(spark, enumerate(texts)))
    expected = Counter((n, int(n % 6 in (1, 3))) for n in range(len(texts)))
    assert tally(result_df, "doc_id", "n_near") == expected


def test_per_row_edit_budget_matches_levenshtein(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(80))) for _ in range(1500)]
    texts += ["".join(rng.choices("ab😀", k=2500)) for _ in range(20)]
    pairs = [
        (text, mutate_text(text, rng.randint(0, 16), rng), rng.randint(2, 8))
        for text in texts
    ]
    pairs = create_literal_df(spark, pairs, "a string, b string, budget int")
    is_within_budget = within_budget(pairs.a, pairs.b, pairs.budget, 2)
    predicates = is_within_budget, levenshtein("a", "b") <= pairs.budget
    assert set(tally(pairs.select(*predicates))) == {(True, True), (False, False)}


def record_scratch_tables(monkeypatch):
    """Return a list that records (step, scan count, row count) for each temporary table stored."""
    recorded = []
    original_stored = steps.TempTableStore.stored

    def store_and_record(temp_store, df, step):
        stored_df = original_stored(temp_store, df, step)
        num_scans = df._jdf.queryExecution().analyzed().collectLeaves().size()
        recorded.append((step, num_scans, stored_df.count()))
        return stored_df

    monkeypatch.setattr(steps.TempTableStore, "stored", store_and_record)
    return recorded


def test_plans_stay_small_across_passes_and_misaligned_keys_are_not_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "CHARS_PER_PASS", 200)
    recorded = record_scratch_tables(monkeypatch)
    prefix = generate_text(1, 90)[:270]
    docs = [(1, f"{prefix}!"), (2, f"{prefix}{generate_text(2, 90)[:200]}!")]
    assert tally(repeated_lines(make_corpus(spark, docs))) == brute_force_dedup(
        docs, LineMatch()
    )
    assert [
        num_rows for step, _, num_rows in recorded if step == "shared-segments"
    ] == [0] * 4
    assert [num_scans for step, num_scans, _ in recorded if step == "first-lines"] == [
        1
    ]


def test_detects_near_duplicates_with_hot_keys_across_passes(spark, monkeypatch):
    for name, value in {
        "CHARS_PER_PASS": 15_000,
        "CROWDED_KEY": 20,
        "_SAMPLED_ONE_IN": 2,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    # Synthetic mutations of a single line.
    rng = random.Random(6)
    line = generate_text(6, 90)[:300]
    docs = [(n, mutate_text(line, rng.randint(4, 24), rng)) for n in range(120)]
    expected = brute_force_dedup(docs, LineMatch())
    assert 10 < sum(n_near for _, _, _, n_near, _ in expected) < 110
    assert tally(repeated_lines(make_corpus(spark, docs))) == expected


def test_each_extra_pass_adds_one_query_and_no_key_table_joins(spark, monkeypatch):
    recorded = record_scratch_tables(monkeypatch)
    join_calls = []
    original_join = line_dedup.join_groups
    monkeypatch.setattr(
        line_dedup,
        "join_groups",
        lambda *args: join_calls.append(1) or original_join(*args),
    )
    line, run_stats = generate_text(1, 90)[:270], []
    docs = [(1, f"{line}!"), (2, f"{line}?")]
    for chars_per_pass in (600, 200):
        monkeypatch.setattr(line_dedup, "CHARS_PER_PASS", chars_per_pass)
        assert tally(repeated_lines(make_corpus(spark, docs))) == brute_force_dedup(
            docs, LineMatch()
        )
        run_stats.append((len(recorded), len(join_calls)))
        recorded.clear()
        join_calls.clear()
    (num_tables, num_joins), three_pass_stats = run_stats
    assert three_pass_stats == (num_tables + 2, num_joins)


def test_long_lines_that_share_a_single_segment_are_not_compared(spark, monkeypatch):
    # Synthetic lines with a common prefix followed by random letters.
    recorded = record_scratch_tables(monkeypatch)
    rng = random.Random(7)
    docs = [
        (n, "Once upon a time, a " + "".join(rng.choices("abcdef", k=380)))
        for n in range(30)
    ]
    assert tally(repeated_lines(make_corpus(spark, docs))) == brute_force_dedup(
        docs, LineMatch()
    )
    assert [num_rows for step, _, num_rows in recorded if step == "pairs"] == [0, 0]


def test_lines_that_share_only_common_phrases_are_not_paired(spark, monkeypatch):
    # Synthetic lines of random characters around two common phrases.
    recorded = record_scratch_tables(monkeypatch)
    rng = random.Random(8)
    template = "{} on the other hand {} as a matter of fact {}"
    fillers = ([rng.randbytes(size).hex() for size in (34, 41, 100)] for _ in range(30))
    docs = [(n, template.format(*filler)) for n, filler in enumerate(fillers)]
    assert tally(repeated_lines(make_corpus(spark, docs))) == brute_force_dedup(
        docs, LineMatch()
    )
    assert sum(
        num_rows for step, _, num_rows in recorded if step == "shared-segments"
    ) >= 4 * len(docs)
    assert [num_rows for step, _, num_rows in recorded if step == "pairs"] == [0, 0]


def test_lead_filter_has_no_false_negatives_at_any_edit_position(spark):
    # Synthetic lines, each followed by a copy that uses its full edit budget on one edit type.
    rng, texts = random.Random(9), []
    for length in [*range(34, 300), *range(34, 140)]:
        for num_deleted, inserted in ((1, "#"), (0, "#"), (1, "")):
            chars = rng.choices("abcdefghé😀", k=length)
            texts.append("".join(chars))
            edit_range = range(rng.choice([length // 2, length]))
            for pos in sorted(
                rng.sample(edit_range, max(2, length // 20)), reverse=True
            ):
                chars[pos : pos + num_deleted] = inserted
            texts.append("".join(chars))
    result_df = repeated_lines(make_corpus(spark, enumerate(texts)))
    assert tally(result_df, "doc_id", "n_near") == Counter(
        (n, n % 2) for n in range(len(texts))
    )


@pytest.mark.parametrize("keys, tiles", [(1, 9), (16, 16)])
def test_key_is_tiled_only_when_its_pairs_exceed_per_task_share(
    spark, monkeypatch, keys, tiles
):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 8)
    entries_df = spark.range(40 * keys).selectExpr(
        f"id % {keys} AS key", "id AS number"
    )
    probes_df = entries_df.selectExpr("*", "50 AS length", "0 AS start", "'' AS lead")
    with steps.TempTableStore() as temp_store:
        pairs = line_dedup._find_candidate_pairs(
            probes_df, entries_df.withColumn("earlier", entries_df.number), temp_store
        )
        pairs = pairs.collect()
    assert (
        len(pairs)
        == len({(row.number, row.earlier) for row in pairs})
        == keys * 40 * 40
    )
    assert len({row.tile for row in pairs}) == tiles


def test_phrase_repeated_within_a_line_is_joined_once(spark, monkeypatch):
    # Synthetic lines with a random prefix and one repeated phrase, plus mutated copies.
    recorded = record_scratch_tables(monkeypatch)
    rng = random.Random(10)
    texts = [rng.randbytes(100).hex() + " So on." * 200 for _ in range(4)]
    docs = list(enumerate(texts + [mutate_text(text, 60, rng) for text in texts[2:]]))
    assert tally(repeated_lines(make_corpus(spark, docs))) == brute_force_dedup(
        docs, LineMatch()
    )
    row_counts = {step: num_rows for step, _, num_rows in recorded}
    assert row_counts["leads"] < row_counts["shared-segments"] / 2


def test_slot_entries_are_joined_only_for_row_with_fetches_flag(spark):
    entries_df = spark.range(9).selectExpr(
        "1L key", "id number", "50 length", "0 start", "0 segment"
    )
    join_sides = (
        line_dedup._partition_by_slot(df, lit(True), 2, 2)
        for df in (entries_df.drop("segment"), entries_df)
    )
    matched_df = line_dedup._match_probes_to_index(*join_sides, LineMatch())
    assert re.search(
        r"Join \[if \(fetches",
        matched_df._jdf.queryExecution().executedPlan().toString(),
    )
    expected = Counter((n, segment) for n in range(9) for segment in (None, 0))
    assert tally(matched_df, "number", "segment") == expected


def test_prunes_unmatchable_lines_and_keys_before_later_joins(spark, monkeypatch):
    # Synthetic lines of random characters, plus a mutated copy of the first.
    recorded = record_scratch_tables(monkeypatch)
    rng = random.Random(11)
    texts = [rng.randbytes(100).hex() for _ in range(50)]
    docs = list(enumerate([*texts, mutate_text(texts[0], 5, rng)]))
    assert tally(repeated_lines(make_corpus(spark, docs))) == brute_force_dedup(
        docs, LineMatch()
    )
    row_counts = {step: num_rows for step, _, num_rows in reversed(recorded)}
    assert row_counts["open-probes"] == row_counts["open-entries"] == 0
    assert row_counts["sharing-lines"] == row_counts["paired-lines"] == 2


def test_searches_cluster_of_similar_lines_without_materializing_all_pairs(
    spark, monkeypatch
):
    # Synthetic lines with a common prefix and random suffixes, so that few of them match each other.
    recorded = record_scratch_tables(monkeypatch)
    rng = random.Random(12)
    prefix = generate_text(12, 90)[:170]
    docs = [(n, prefix + "".join(rng.choices("abé😀", k=22))) for n in range(200)]
    expected = brute_force_dedup(docs, LineMatch())
    assert 20 < sum(n_near for _, _, _, n_near, _ in expected) < 180
    assert tally(repeated_lines(make_corpus(spark, docs))) == expected
    assert sum(num_rows for step, _, num_rows in recorded if step == "pairs") < 2 * len(
        docs
    )
    assert max(
        num_rows for step, _, num_rows in recorded if step == "crowd-lines"
    ) < 2 * len(docs)


def test_histogram_lower_bound_never_exceeds_edit_distance(spark):
    rng = random.Random(13)
    texts = ["".join(rng.choices("ab 😀", k=rng.randrange(20))) for _ in range(500)]
    pairs = [(text, mutate_text(text, rng.randint(0, 6), rng)) for text in texts]
    pairs = create_literal_df(spark, pairs, "a string, b string")
    pairs = with_char_histogram(with_char_histogram(pairs, "a", "left"), "b", "right")
    slack_counts = tally(
        pairs.select(
            levenshtein("a", "b") - edit_distance_lower_bound(pairs.left, pairs.right)
        )
    )
    assert min(slack_counts) == (0,) and slack_counts[0,] > len(texts) / 2
