"""Detect and redact personal data (PII), including kinds not covered by any rule.

Addresses and numbers in a known format (see `mentions`) are the seeds. The words around a mention
are its context patterns. Patterns and distinct values form a bipartite graph that is scored
iteratively, as in Snowball (Agichtein and Gravano, 2000): a pattern's confidence comes from the
values it matches, and a value is trusted if a reliable pattern matches it. Every occurrence of a
trusted value is then flagged.

The graph stores only hashes of the values. If any pattern is reliable, a second pass finds the
plain words and short numbers in its slot. These are flagged only if the pattern stays reliable with
all of them counted as negatives, and only in that slot, since elsewhere they may be ordinary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardwatch.llm.arrays import chunk_batches
from wardwatch.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    wrap_with_row_key,
    unwrap_with_new_text,
    row_key,
    valid_utf8_text,
)
from wardwatch.llm.mentions import (
    BASE_KINDS,
    MENTION_PREFILTER_PATTERN,
    Mention,
    SlotMatcher,
    extract_context_patterns,
    find_mentions,
)
from wardwatch.llm.steps import (
    Batches,
    join_groups,
    map_batches,
    stored,
    materialize_with_counts,
)

PII_KINDS = (*BASE_KINDS, "identifier")

_MENTION_SCHEMA = f"{ROW_KEY_SCHEMA}, kind string, start long, end long, value string, patterns array<string>"
_SAMPLE_FRACTION = 1 / 32
_MENTION_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.list_(pa.string()),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters for propagating trust from the seed values.

    A pattern's confidence is sum(trust) / (count + `doubt`) over its distinct values, so a pattern
    needs many values to reach `min_confidence`. Seeds have trust 1, and other values take the
    confidence of their best pattern. Trust therefore decays with each iteration, for at most
    `max_turns` iterations.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    max_turns: int = 4


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for each input row.

    Each span has a kind from `PII_KINDS` and start and end offsets in code points. Spans are sorted
    by start, then by kind, and spans of different base kinds may overlap. A null text has no spans.
    Duplicate rows and duplicate texts add no evidence for a pattern.
    """
    rows = (
        wrap_with_row_key(docs)
        .select(*ROW_KEY, "row.doc_id")
        .join(_find_pii_spans(docs, config), ROW_KEY, "left")
    )
    return rows.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in `docs` with its kind, e.g. [EMAIL], merging overlapping spans."""
    rows = wrap_with_row_key(docs).join(_find_pii_spans(docs, config), ROW_KEY, "left")
    text_with_pii = when(col("spans").isNotNull(), make_valid_utf8("row.text"))
    redacted = arrow_udf(_redact, "string")(text_with_pii, "spans")
    return unwrap_with_new_text(
        rows.select("row", coalesce(redacted, "row.text").alias("text"))
    )


def propagate_trust(
    edges: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> tuple[DataFrame, DataFrame | None]:
    """Propagate trust from the seeds over distinct (`pattern`, `value`, `seed`) edges.

    Returns the trusted values (`value`, `trust`) and the reliable patterns (`pattern`, `n_values`,
    `confidence`). The latter is None if no pattern is reliable.
    """
    patterns = edges.groupBy("pattern").agg(count("*").alias("n_values"))
    max_confidence = col("n_values") / (col("n_values") + config.doubt)
    patterns = stored(
        patterns.filter(max_confidence >= config.min_confidence), "patterns"
    )
    edges = stored(
        join_groups(edges, patterns, ["pattern"], "n_values", ["value"]), "graph"
    )
    seeds = edges.filter("seed").select("value", lit(1.0).alias("trust"))

    trusted, n_trusted = materialize_with_counts(seeds.distinct(), "trusted-values")
    reliable_patterns, n_reliable = None, 0
    for _ in range(config.max_turns):
        confidence = F.sum("trust") / (col("n_values") + config.doubt)
        scored = edges.join(trusted, "value").groupBy("pattern", "n_values")
        # Round so that the threshold check does not depend on summation order.
        scored = scored.agg(F.round(confidence, 9).alias("confidence"))
        reliable_patterns = scored.filter(col("confidence") >= config.min_confidence)
        reliable_patterns, n_reliable = materialize_with_counts(
            reliable_patterns, "patterns"
        )
        if not n_reliable:
            break
        non_seed_edges = edges.filter("NOT seed").select("pattern", "value")
        matched = join_groups(
            non_seed_edges, reliable_patterns, ["pattern"], "n_values", ["value"]
        )
        trusted = seeds.union(matched.select("value", "confidence")).groupBy("value")
        prev_n_trusted = n_trusted
        trusted, n_trusted = materialize_with_counts(
            trusted.agg(F.max("trust").alias("trust")), "trusted-values"
        )
        if n_trusted == prev_n_trusted:
            break
    return trusted, reliable_patterns if n_reliable else None


def _extract_mentions(docs: DataFrame, slots: SlotMatcher | None = None) -> DataFrame:
    mentions = map_batches(
        docs.select(*row_key(), valid_utf8_text()),
        _extract_mention_batches,
        _MENTION_SCHEMA,
        slots,
    )
    return stored(mentions.withColumn("value", xxhash64("value")), "mentions")


def _find_plain_value_mentions(
    docs: DataFrame, reliable_patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Find plain-value mentions whose pattern stays reliable once those values are counted.

    Extra values can only lower confidence, so patterns that fail on a sample skip the full scan.
    """
    count_exprs = count("*").alias("uses"), count_distinct("value").alias("n_plain")
    weight = col("n_values") + config.doubt
    confidence = F.round(col("confidence") * weight / (weight + col("n_plain")), 9)
    for docs_to_scan in (docs.sample(_SAMPLE_FRACTION, seed=0), docs):
        slots = SlotMatcher(
            row.pattern for row in reliable_patterns.select("pattern").toLocalIterator()
        )
        slot_mentions = _extract_mentions(docs_to_scan, slots).withColumn(
            "pattern", explode("patterns")
        )
        pattern_counts = slot_mentions.groupBy("pattern").agg(*count_exprs)
        pattern_counts = (
            reliable_patterns.drop("uses", "n_plain")
            .join(pattern_counts, "pattern", "left")
            .fillna(0)
        )
        still_reliable = pattern_counts.filter(confidence >= config.min_confidence)
        reliable_patterns, n_reliable = materialize_with_counts(
            still_reliable, "patterns"
        )
        if not n_reliable:
            break
    matched = join_groups(
        slot_mentions,
        reliable_patterns.select("pattern", "uses"),
        ["pattern"],
        "uses",
        ROW_KEY,
    )
    return matched.drop("pattern", "uses")


def _find_pii_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = _extract_mentions(docs)
    edges = mentions.select(explode("patterns").alias("pattern"), "value", "kind")
    edges = edges.groupBy("pattern", "value").agg((count("kind") > 0).alias("seed"))
    trusted, reliable_patterns = propagate_trust(
        stored(edges, "pattern-values"), config
    )

    discovered = mentions.filter("kind IS NULL").join(trusted, "value", "left_semi")
    if reliable_patterns is not None:
        discovered = discovered.unionByName(
            _find_plain_value_mentions(docs, reliable_patterns, config)
        )
    pii_mentions = (
        mentions.filter("kind IS NOT NULL")
        .unionByName(discovered)
        .fillna(PII_KINDS[-1], "kind")
    )
    rank = array_position(lit(list(PII_KINDS)), col("kind")).alias("rank")
    span = struct("kind", "start", "end").alias("span")
    sorted_spans = sort_array(collect_set(struct("start", rank, span)))
    return pii_mentions.groupBy(ROW_KEY).agg(sorted_spans["span"].alias("spans"))


def _iter_mentions_with_patterns(text: str) -> Iterator[tuple[Mention, list[str]]]:
    return (
        (mention, extract_context_patterns(text, mention))
        for mention in find_mentions(text)
    )


def _extract_mention_batches(batches: Batches, slots: SlotMatcher | None) -> Batches:
    search = slots.fillers if slots else _iter_mentions_with_patterns
    for batch in chunk_batches(batches):
        if not slots:
            batch = batch.filter(
                pc.match_substring_regex(batch["text"], MENTION_PREFILTER_PATTERN)
            )
        rows = [
            (row_index, *mention, text[mention.start : mention.end], patterns)
            for row_index, text in enumerate(batch["text"].to_pylist())
            for mention, patterns in search(text)
        ]
        if rows:
            row_indices, *fields = zip(*rows)
            keys = batch.select(ROW_KEY).take(pa.array(row_indices)).columns
            names = [*ROW_KEY, "kind", "start", "end", "value", "patterns"]
            yield pa.record_batch(
                [*keys, *map(pa.array, fields, _MENTION_TYPES)], names
            )


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str, spans: list[dict]) -> str:
        parts, position = [], 0
        for span in spans:
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        return "".join(parts) + text[position:]

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [text and redact_text(text, row_spans) for text, row_spans in rows], pa.string()
    )
