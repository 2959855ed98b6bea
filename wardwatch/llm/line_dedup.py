"""Exact and near-duplicate line removal across a corpus, without Python UDFs.

This implements the segment-partition similarity join of Li et al. (Pass-Join, 2011). A line with an
edit budget of k is indexed by k + 1 disjoint segments, so any matching line contains one of them at
a nearby offset. Segment size depends only on a line's length class, so one probe covers the whole
class, and the probe count grows with line length rather than with the square of the edit budget.
Among the unedited segments, one is preceded by exactly as many edits as segments. Early segments
can therefore shift very little: they get their own join keys and are probed at only a few offsets.
The first such segment has at most n edits in the n segments before it, for any n, so the preceding
context must be similar too, which rarely happens by chance. Most lines have room for an extra
segment. A match then contains a second such segment, so a shared prefix alone can be ignored.

Exact duplicates are collapsed first. The passes over all keys shuffle only numeric columns. Shared
keys are enriched with their preceding context (`lead`), and full text is joined in only for lines
whose leads are similar. Pairs are never materialized for keys shared by many lines: each line
instead scans its candidate group (`crowd`) until it finds a match.
"""

import math
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    ceil,
    col,
    collect_set,
    concat,
    count_if,
    decode,
    desc,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wardwatch.functions.values import evaluate_once
from wardwatch.llm.corpus import ROW_KEY, unwrap_with_new_text, row_key, text_or_empty
from wardwatch.llm.edit_distance import (
    edit_distance_lower_bound,
    with_char_histogram,
    utf32_substring,
    to_utf32,
    within_budget,
)
from wardwatch.llm.steps import (
    MAX_SALTED_GROUPS,
    TempTableStore,
    join_groups,
    setting,
    get_shuffle_partitions,
    stored,
)

# The range of keys a pass processes per length class. Keys are ranked by segment, then by hash.
Ranks = Mapping[int, range] | None

LINES_PER_BLOCK = 128
# Pairs are enumerated for keys with up to this many entries, keeping them linear in the probe count.
FEW_ENTRIES = 16
# A key with more occurrences than this is a hot key: it produces too many pairs for a single task.
CROWDED_KEY = 1024
# Keys are several times larger than their text, so a large corpus is shuffled in multiple passes.
CHARS_PER_PASS = 2**25
# The driver JVM needs several times this much memory to build each broadcast table.
BROADCAST_BYTES = 8 * 2**20

_MAX_PASSES = 16
# Each task holds the segments of this many characters in a hash table.
_CHARS_PER_TASK = 2**21
_TEXTS_PER_BLOCK = 16
# A sort-merge join buffers a tile's index entries in memory.
_MAX_PER_BLOCK = 2**15
_LINES_PER_PAGE = 512
_KEY_SHARES = 1024
_MAX_LENGTH = 2**31 - 1
_ALL_RANKS = range(_MAX_LENGTH * _KEY_SHARES)
_SAMPLED_ONE_IN = 64
_WHITESPACE = " \t\r\f\v"
_FINGERPRINT = ["hash", "second_hash"]
# Probes skip offsets only while keys stay this long, since shorter keys collide by chance.
_SELECTIVE_KEY = 15
_MAX_STRIDE = 3
_LEAD_CHARS = 28


@dataclass(frozen=True)
class LineMatch:
    """Match thresholds: within `percent` edits per 100 code points of the longer line, or `edits`.

    Lines shorter than `min_length` code points must match exactly.
    """

    edits: int = 2
    min_length: int = 32
    percent: int = 5

    def __post_init__(self):
        if not 0 <= self.percent < 50:
            raise ValueError("Less than half of a line may be edited.")
        if self.min_length < (self.edits + 1) ** 2 or not self._segment_size(0):
            raise ValueError("Lines this short cannot be cut into enough segments.")

    def budget(self, longer_length: Column) -> Column:
        """Return the maximum edit distance between two lines, given the longer line's length."""
        return self._edits(longer_length, 100)

    def indexed(
        self, lines: DataFrame, classes: Collection[int], ranks: Ranks = None
    ) -> DataFrame:
        """Build the segment index for `classes`, with one key per segment and probe alignment."""
        length_class = self.class_of(col("length"))
        lines = self._around(lines, classes).filter(length_class.isin(*classes))
        lines = _with_class_ranges(
            lines, self._stretches(classes, ranks, drift=0), length_class, length_class
        )
        last_segment = self.last_segment(col("length"))
        lines = _slice_to_range(lines, last_segment * col("size") + col("stride") - 1)
        first = "int(first_start div size) * stride"
        end = "int(last_start div size + 1) * stride"
        lines = lines.withColumn(
            "nth", expr(f"explode(sequence({first}, {end} - 1, 1))")
        )
        keys = _extract_keys(
            lines, evaluate_once(expr("int(nth div stride) * size + nth % stride"))
        )
        return keys.selectExpr(
            "key", "number", "length", "start", "int(start div size) AS segment"
        )

    def probes(
        self, lines: DataFrame, classes: Collection[int], ranks: Ranks = None
    ) -> DataFrame:
        """Generate each line's probe keys for every one of `classes` that could contain a match."""
        length = col("length")
        min_class = self.class_of(
            greatest(length - self.budget(length), lit(self.min_length))
        )
        min_class = greatest(min_class, lit(min(classes)))
        max_class = self.class_of(length + self._most_edits(length))
        class_ranges = self._stretches(classes, ranks, drift=1)
        lines = _with_class_ranges(
            self._around(lines, classes), class_ranges, min_class, max_class
        )
        lines = _slice_to_range(lines, length - col("key_size"))
        keys = _extract_keys(
            lines, expr("explode(sequence(first_start, last_start, stride))")
        )
        return keys.select("key", "number", "length", "start")

    def class_of(self, length: Column) -> Column:
        """Return the length class, starting at 0 for the shortest lines eligible for fuzzy matching."""
        return F.length(F.bin(call_function("div", length, lit(self.min_length)))) - 1

    def segments(self, length: int) -> int:
        """Return the minimum number of indexed segments for a line of this length."""
        return max(length * self.percent // (100 - self.percent), self.edits) + 1

    def last_segment(self, length: Column) -> Column:
        """Return the zero-based number of the last indexed segment, counting an extra one if it fits."""
        max_segments = call_function("div", length, self.segment_size(length))
        return least(max_segments.cast("int") - 1, self._most_edits(length) + 1)

    def segment_size(self, length: Column) -> Column:
        """Return the number of characters per segment for a line of this length."""
        sizes = ", ".join(
            str(self._segment_size(class_id))
            for class_id in range(_MAX_LENGTH.bit_length())
        )
        return expr(f"array({sizes})")[self.class_of(length)]

    def _edits(self, length: Column, denominator: int) -> Column:
        scaled_edits = call_function(
            "div", length.cast("long") * self.percent, lit(denominator)
        )
        return greatest(scaled_edits.cast("int"), lit(self.edits))

    def _most_edits(self, length: Column) -> Column:
        """Return the edit budget between a line and the longest line that can match it."""
        return self._edits(length, 100 - self.percent)

    def _segment_size(self, length_class: int) -> int:
        shortest = self.min_length << length_class
        edits = max(self.edits, Fraction(shortest * self.percent, 100 - self.percent))
        return min(shortest // (edits + 1), self.min_length)

    def _around(self, lines: DataFrame, classes: Collection[int]) -> DataFrame:
        """Filter to lines that could match one of `classes`, using bounds the scan can push down."""
        shortest = self.min_length << min(classes)
        longest = self.min_length << max(classes) + 1
        bounds = shortest - self.segments(shortest), longest + self.segments(longest)
        return lines.filter(col("length").between(*bounds))

    def _stretches(self, classes: Collection[int], ranks: Ranks, drift: int) -> Column:
        """Return an array of key ranges (see `_stretch`) for every class up to `max(classes)`."""
        rank_ranges = (
            (ranks or {}).get(class_id, _ALL_RANKS)
            for class_id in range(max(classes) + 1)
        )
        structs = (
            self._stretch(class_id, rank_range, drift)
            for class_id, rank_range in enumerate(rank_ranges)
        )
        return expr(f"array({', '.join(structs)})")

    def _stretch(self, length_class: int, ranks: range, drift: int) -> str:
        """Build SQL for a struct of key offsets for `ranks`, if segment n shifts by up to n * `drift`.

        The first and last segments cover only some hash buckets; inner segments cover all of them.
        """
        size = self._segment_size(length_class)
        stride = min(max(size - _SELECTIVE_KEY + 1, 1), _MAX_STRIDE)
        (first, first_bucket), (last, last_bucket) = (
            divmod(ranks[n], _KEY_SHARES) for n in (0, -1)
        )
        fields = {
            "class": length_class,
            "size": size,
            "stride": stride,
            "key_size": size - stride + 1,
            "last_zone": (size - stride) // 2,
            "first_start": first * (size - drift) // stride**drift * stride**drift,
            "first_share": first_bucket,
            "first_inner": (
                (first + 1) * (size - drift) if first < last else _MAX_LENGTH
            ),
            "last_inner": (
                (last - 1) * (size + drift) + stride - 1 if first < last else -1
            ),
            "last_share": last_bucket,
            "last_start": last * (size + drift) + stride - 1,
        }
        return f"struct({', '.join(f'{min(n, _MAX_LENGTH)} AS {name}' for name, n in fields.items())})"


def repeated_lines(docs: DataFrame, match: LineMatch = LineMatch()) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_exact`, `n_near` and the deduplicated `text` per input row.

    Lines are split on \\n and trimmed for comparison. A line is removed if it matches a line with a
    smaller `doc_id`, or an earlier line of the same text, even if that line is also removed. Blank
    lines and null texts are preserved. Duplicate rows are not deduplicated against each other.
    """
    count_cols = ["n_lines", "n_exact", "n_near"]
    return _strip_duplicate_lines(docs, match).select("row.doc_id", *count_cols, "text")


def remove_repeated_lines(docs: DataFrame, match: LineMatch = LineMatch()) -> DataFrame:
    """Return `docs` with the text from `repeated_lines`, dropping rows that become blank."""
    has_content = btrim("text", lit(f"{_WHITESPACE}\n")) != ""
    # If pushed down below the rewrite, the filter would split the text again for each of its lines.
    deduplicated = _strip_duplicate_lines(docs, match).withColumn(
        "text", evaluate_once(col("text"))
    )
    return unwrap_with_new_text(
        deduplicated.filter(expr("n_exact + n_near = 0") | has_content)
    )


def _strip_duplicate_lines(docs: DataFrame, match: LineMatch) -> DataFrame:
    texts = docs.select(*row_key(), text_or_empty())
    occurrences = _lines(texts.select(*ROW_KEY, posexplode(split("text", "\n"))))
    by_fingerprint = occurrences.groupBy(_FINGERPRINT)
    agg_exprs = ("min(place) AS first", "count(*) AS copies", "any_value(line) AS line")
    with TempTableStore() as temp_store:
        distinct_lines = temp_store.stored(
            by_fingerprint.agg(*map(expr, agg_exprs)), "distinct-lines"
        )
        duplicated_lines = stored(
            distinct_lines.filter("copies > 1").drop("line"), "copied-lines"
        )
        lines = _number_lines(distinct_lines, match)
    near_duplicates = _find_near_duplicate_lines(lines, match)

    copies = join_groups(
        occurrences,
        duplicated_lines,
        _FINGERPRINT,
        "copies",
        ["place"],
        BROADCAST_BYTES,
    )
    removed = copies.filter("place != first").select(
        "place.*", lit(False).alias("near")
    )
    removed = removed.union(near_duplicates.select("place.*", lit(True))).groupBy(
        ROW_KEY
    )
    removed = removed.agg(
        collect_set("pos").alias("gone"), count_if("near").alias("n_near")
    )

    rows = docs.select(*row_key(), struct("*").alias("row")).join(
        removed, ROW_KEY, "left"
    )
    rows = rows.withColumn("lines", split("row.text", "\n"))
    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), gone), pos -> lines[pos])"
    )
    return rows.selectExpr(
        "row",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "coalesce(array_size(gone) - n_near, 0) AS n_exact",
        "coalesce(n_near, 0) AS n_near",
        f"if(gone IS NULL, row.text, array_join({retained_lines}, '\\n')) AS text",
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only where present, since trimming scans the whole line."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return when(is_padded, btrim(line, lit(_WHITESPACE))).otherwise(line)


def _lines(exploded: DataFrame) -> DataFrame:
    """Return the non-blank lines from (`pos`, `col`) rows, with their `place` and fingerprint."""
    line = _trim_line(col("col")).alias("line")
    lines = exploded.select(struct(*ROW_KEY, "pos").alias("place"), line).filter(
        "line != ''"
    )
    hashes = {name: xxhash64(lit(name), "line") for name in _FINGERPRINT}
    return lines.withColumns(hashes)


def _with_class_ranges(
    lines: DataFrame, class_ranges: Column, min_class: Column, max_class: Column
) -> DataFrame:
    """Explode each line into one row per class from `min_class` to `max_class`, with its key range."""
    lines = lines.select("number", "length", "line", min_class.alias("lowest"))
    n_classes = greatest(max_class - col("lowest") + 1, lit(0))
    return lines.select(
        "*", inline(F.slice(class_ranges, col("lowest") + 1, n_classes))
    )


def _slice_to_range(lines: DataFrame, last_start: Column) -> DataFrame:
    """Add `wide`, the UTF-32 substring covered by the key range, up to a key at `last_start`."""
    lines = lines.withColumn(
        "last_start", evaluate_once(least("last_start", last_start))
    )
    substring = expr(
        "substr(line, first_start + 1, last_start - first_start + key_size)"
    )
    return lines.filter("first_start <= last_start").withColumn(
        "wide", evaluate_once(to_utf32(substring))
    )


def _extract_keys(lines: DataFrame, start: Column) -> DataFrame:
    """Compute the `key` at each `start`, if in range. A segment fits `stride` consecutive keys.

    Segment n shifts by at most n offsets. While these windows do not overlap, each is a `zone` that
    is hashed into the key, and offsets between them are skipped. Later segments share the last zone.
    """
    lines = lines.withColumn("start", start)
    lines = lines.withColumn(
        "zone", expr("least(int((start + last_zone) div size), last_zone)")
    )
    lines = lines.withColumn("zone", evaluate_once(col("zone")))
    in_zone = "start >= zone * (size - 1) AND start < zone * (size + 1) + stride"
    lines = lines.filter(f"zone = last_zone OR {in_zone}")
    substring = utf32_substring(
        col("wide"), expr("start - first_start"), col("key_size")
    )
    # The hash bucket filters would otherwise recompute the key for every reference to it.
    lines = lines.withColumn("key", evaluate_once(xxhash64("class", "zone", substring)))
    bucket = f"(key & {_KEY_SHARES - 1})"
    lines = lines.filter(f"start >= first_inner OR {bucket} >= first_share")
    return lines.filter(f"start <= last_inner OR {bucket} <= last_share")


def _number_lines(distinct_lines: DataFrame, match: LineMatch) -> DataFrame:
    """Assign lines eligible for fuzzy matching a `number` that increases with their first `place`.

    Files are sorted by length and use small Parquet pages, so a pass reads only the lengths it needs.
    """
    lines = distinct_lines.selectExpr(
        "first AS place", "line", "length(line) AS length"
    )
    lines = lines.filter(col("length") >= match.min_length).orderBy("place")
    lines = lines.withColumn("number", monotonically_increasing_id())
    with setting(
        lines.sparkSession, "parquet.page.row.count.limit", str(_LINES_PER_PAGE)
    ):
        return stored(lines.sortWithinPartitions("length"), "numbered-lines")


def _plan_passes(chars_by_class: dict[int, int]) -> Iterator[dict[int, range]]:
    """Plan evenly sized passes, yielding each pass's range of the key space per length class.

    Each pass covers as few classes as possible, so it can skip generating keys for the others.
    """
    total_chars = sum(chars_by_class.values())
    n_passes = min(math.ceil(total_chars / CHARS_PER_PASS), _MAX_PASSES)
    for pass_index in range(n_passes):
        bounds = (
            total_chars * pass_index // n_passes,
            total_chars * (pass_index + 1) // n_passes,
        )
        key_ranges, offset = {}, 0
        for length_class, size in sorted(chars_by_class.items()):
            ends = ((bound - offset) * _KEY_SHARES // size for bound in bounds)
            if key_range := range(*(min(max(end, 0), _KEY_SHARES) for end in ends)):
                key_ranges[length_class] = key_range
            offset += size
        if key_ranges:
            yield key_ranges


def _ranks(key_range: range, avg_segments: int) -> range:
    """Convert a range of a class's key space to ranks, given the average segments per line."""
    stop = (
        key_range.stop * avg_segments
        if key_range.stop < _KEY_SHARES
        else _ALL_RANKS.stop
    )
    return range(key_range.start * avg_segments, stop)


def _find_shared_keys(
    lines: DataFrame, match: LineMatch, temp_store: TempTableStore
) -> DataFrame:
    """Return probes that hit another line's segment at a valid offset, and their keys' index entries.

    Each pass covers adjacent segments, so it generates keys for only a slice of each line.
    Hot keys are detected from a sample. Their probes are salted across all tasks and always kept.
    """
    class_stats = lines.groupBy(match.class_of(col("length"))).agg(
        F.sum("length"), F.count("*")
    )
    class_stats = class_stats.collect() or [(0, 1, 1)]
    chars_by_class = {class_id: size for class_id, size, _ in class_stats}
    avg_segments = {
        class_id: match.segments(size // count) for class_id, size, count in class_stats
    }
    passes = list(_plan_passes(chars_by_class))
    spark = lines.sparkSession
    n_tasks = math.ceil(sum(chars_by_class.values()) / len(passes) / _CHARS_PER_TASK)
    n_tasks = max(n_tasks, spark.sparkContext.defaultParallelism)

    sample = lines.sample(1 / _SAMPLED_ONE_IN, seed=0)
    sample = match.probes(sample, chars_by_class).union(
        match.indexed(sample, chars_by_class).drop("segment")
    )
    hot_keys = (
        sample.groupBy("key")
        .count()
        .filter(col("count") * _SAMPLED_ONE_IN > CROWDED_KEY)
    )
    key_literals = [
        f"{key}L" for key, _ in hot_keys.orderBy(desc("count")).take(MAX_SALTED_GROUPS)
    ]
    is_hot_key = expr(f"key IN ({', '.join(key_literals or ['0L'])})")
    n_salts = 4 * max(get_shuffle_partitions(lines), n_tasks)
    for key_ranges in passes:
        ranks = {
            class_id: _ranks(key_range, avg_segments[class_id])
            for class_id, key_range in key_ranges.items()
        }
        sides = match.probes(lines, key_ranges, ranks), match.indexed(
            lines, key_ranges, ranks
        )
        probes, index = (
            _partition_by_slot(side, is_hot_key, n_salts, n_tasks) for side in sides
        )
        temp_store.stored(
            _match_probes_to_index(probes, index, match), "shared-segments"
        )
    return temp_store.all_of("shared-segments")


def _with_leads(keys: DataFrame, lines: DataFrame, match: LineMatch) -> DataFrame:
    """Add `lead`, the characters before each key, and `run`, a hash of those and one more segment.

    A line's rows with the same key and lead collapse into one at the last offset, flagged `repeats`.
    """

    def get_preceding_chars(max_chars: int) -> Column:
        count = least("start", lit(max_chars))
        return utf32_substring(col("wide"), col("start") - count, count)

    # Decoding strips a leading byte order mark, so prepend one to preserve any in the line itself.
    lead = decode(
        concat(to_utf32(lit("\ufeff")), get_preceding_chars(_LEAD_CHARS)), "UTF-32"
    )
    context_hash = xxhash64(
        get_preceding_chars(_LEAD_CHARS + match.min_length + _MAX_STRIDE)
    )
    max_exprs = (F.max(name).alias(name) for name in ("start", "segment", "run"))
    # The left side of a sort-merge join is streamed, so a line is not copied for each of its keys.
    return (
        lines.repartition(get_shuffle_partitions(lines), "number")
        .select("number", to_utf32("line").alias("wide"))
        .join(keys.hint("merge"), "number")
        .select(*keys.columns, lead.alias("lead"), context_hash.alias("run"))
        .groupBy("number", "length", "key", "lead", isnull("segment").alias("probing"))
        .agg(*max_exprs, expr("count(*) > 1 AS repeats"))
        .drop("probing")
    )


def _partition_by_slot(
    keys: DataFrame, crowded: Column, width: int, n_partitions: int
) -> DataFrame:
    """Repartition by `slot`: the key itself, or one of `width` salt values for a hot key (`crowd`).

    Each salt value also gets a placeholder row with no line, so the two sides always join on it.
    """
    slot = expr(
        f"coalesce(if(crowd IS NULL, NULL, pmod(xxhash64(number), {width})), key)"
    )
    keys = keys.withColumn("crowd", when(crowded, col("key"))).withColumn("slot", slot)
    placeholders = keys.sparkSession.range(width, numPartitions=1).selectExpr(
        "id slot", "id crowd"
    )
    return (
        keys.drop("key")
        .unionByName(placeholders, allowMissingColumns=True)
        .repartition(n_partitions, "slot")
    )


def _match_probes_to_index(
    probes: DataFrame, index: DataFrame, match: LineMatch
) -> DataFrame:
    """Return probes that hit the index, with a null `segment`, and each entry of their slots once.

    Both joins reuse the same shuffle of the index, so a pass is a single query with no broadcast.
    """
    entries = index.select(col("slot").alias("held"), _entry("crowd").alias("earlier"))
    # Accepting any other line, not just an earlier one, lets the semi join exit early on frequent keys.
    is_candidate = expr("earlier.number != number") & _fits(match)
    is_hot_key = expr("crowd IS NOT NULL AND earlier.crowd IS NOT NULL")
    same_slot = expr("slot = held")
    # This nondeterministic column stops Spark from pushing the semi join below the shuffle.
    probes = probes.withColumn("arrival", monotonically_increasing_id())
    hits = probes.join(
        entries.hint("shuffle_hash"),
        same_slot & (is_hot_key | is_candidate),
        "left_semi",
    )
    hits = hits.selectExpr(
        "*", "row_number() OVER (PARTITION BY slot ORDER BY arrival) AS nth"
    )
    hits = hits.selectExpr(
        "*", "explode(if(nth = 1, array(false, true), array(false))) AS fetches"
    )
    # Non-fetching rows look up a random slot to avoid scanning every entry of their own slot.
    fetch_condition = expr(
        "if(fetches, slot, xxhash64(slot, number, start)) = held AND fetches"
    )
    joined = hits.hint("shuffle_hash").join(entries, fetch_condition, "left")
    line_exprs = (
        f"if(fetches, earlier.{name}, {name}) {name}"
        for name in ("number", "length", "start")
    )
    key_expr = "coalesce(if(fetches, earlier.crowd, crowd), slot) AS key"
    return joined.selectExpr(key_expr, *line_exprs, "earlier.segment").filter(
        "number IS NOT NULL"
    )


def _find_near_duplicate_lines(lines: DataFrame, match: LineMatch) -> DataFrame:
    """Return the `place` of each line within the edit budget of an earlier, different line.

    Each probe is first compared with the earliest line of its segment, which resolves a cluster of
    variants in linear time. The remaining probes are paired with every line of a rare segment, or
    scan the lines of a frequent segment until the first match.
    """
    with TempTableStore() as temp_store:
        with TempTableStore() as pass_store:
            keys = _find_shared_keys(lines, match, pass_store)
            lines = temp_store.stored(
                _filter_by_line_number(lines, keys), "sharing-lines"
            )
            keys = temp_store.stored(_with_leads(keys, lines, match), "leads")
        entry = _entry("lead", "run", "repeats").alias("earlier")
        index = keys.filter("segment IS NOT NULL").select("key", "number", entry)
        first_pairs = _pair_with_first_entry(
            keys.filter("segment IS NULL").drop("segment"), index, match, temp_store
        )
        resolved = _verify_candidate_pairs(
            first_pairs.filter("aligned"), "first", lines, match
        )

        probes = temp_store.stored(
            first_pairs.join(resolved, "number", "left_anti"), "open-probes"
        )
        pending_keys = temp_store.stored(
            probes.select("key", "uses").distinct(), "open-keys"
        )
        index = temp_store.stored(_join_keys(index, pending_keys), "open-entries")
        is_rare = col("uses") <= FEW_ENTRIES
        candidates = _find_candidate_pairs(
            probes.filter(is_rare), index.filter(is_rare), temp_store
        )
        matched = _verify_candidate_pairs(
            candidates.filter(_is_newly_aligned(match)), "earlier.number", lines, match
        )
        if not pending_keys.filter(~is_rare).isEmpty():
            groups = _build_candidate_groups(
                probes.filter(~is_rare), index.filter(~is_rare), match, temp_store
            )
            matched = matched.union(
                _verify_candidate_groups(groups, lines, match, temp_store)
            ).distinct()
    return matched.union(resolved).select("place")


def _filter_by_line_number(lines: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Filter `lines` to `line_numbers`. Materializing the result keeps other text out of later joins."""
    return lines.join(line_numbers.select("number").distinct(), "number", "left_semi")


def _pair_with_first_entry(
    probes: DataFrame, index: DataFrame, match: LineMatch, temp_store: TempTableStore
) -> DataFrame:
    """Return probes after their key's `first` line, with the key's `uses` and an `aligned` flag."""
    first_entries = index.groupBy("key").agg(
        F.count("*").alias("uses"), F.min("earlier").alias("earlier")
    )
    pairs = probes.join(temp_store.stored(first_entries, "first-lines"), "key").filter(
        "earlier.number < number"
    )
    pairs = pairs.withColumns(
        {"first": col("earlier.number"), "aligned": _is_aligned(match)}
    )
    return temp_store.stored(pairs.drop("earlier"), "later-probes")


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, temp_store: TempTableStore
) -> DataFrame:
    """Join each probe to every index entry (`earlier`) with the same key."""
    probes, index = _assign_tiles(probes, index, LINES_PER_BLOCK, temp_store)
    return probes.join(index.select("tile", "earlier"), "tile")


def _build_candidate_groups(
    probes: DataFrame, index: DataFrame, match: LineMatch, temp_store: TempTableStore
) -> DataFrame:
    """Assign each probing line (`seeks`) to one group (`key`) that holds all its possible matches.

    The group key is the earliest line across all of the line's keys, which its variants share. Two
    lines are therefore compared once, however many keys they share. Key occurrences in a common
    passage are included directly; any other may be a chance hit and needs an aligned counterpart.
    """
    probes = temp_store.stored(_flag_common_leads(probes, "lead"), "frequent-probes")
    index = temp_store.stored(
        _flag_common_leads(index, "earlier.lead"), "frequent-entries"
    )
    tiled_probes, tiled_index = _assign_tiles(
        probes, index, LINES_PER_BLOCK, temp_store
    )

    def select_members(
        side: DataFrame, tiled_side: DataFrame, other_side: DataFrame
    ) -> DataFrame:
        aligned = _semi_join(
            tiled_side.filter("NOT common"),
            other_side,
            "tile",
            _is_newly_aligned(match),
        )
        return side.filter("common").unionByName(aligned.drop("tile"))

    tiled_index = tiled_index.drop("number")
    probe_members = select_members(probes, tiled_probes, tiled_index).selectExpr(
        "key", "uses", "number", "min(first) OVER (PARTITION BY number) AS crowd"
    )
    probe_members = temp_store.stored(probe_members, "seeking-probes")
    keys = temp_store.stored(probe_members.drop("number").distinct(), "crowd-keys")
    entries = select_members(index.drop("number"), tiled_index, tiled_probes).select(
        "key", "earlier.number"
    )
    index_members = _join_keys(entries, keys).selectExpr(
        "crowd AS key", "number", "false AS seeks"
    )
    return index_members.union(
        probe_members.selectExpr("crowd", "number", "true")
    ).distinct()


def _flag_common_leads(occurrences: DataFrame, lead_col: str) -> DataFrame:
    """Add `common`: whether many rows in a block of a key's occurrences share a full-length lead."""
    window_spec = f"PARTITION BY key, {lead_col}, pmod(xxhash64(number), ceil(uses / {_MAX_PER_BLOCK}))"
    is_common = f"length({lead_col}) = {_LEAD_CHARS} AND count(*) OVER ({window_spec}) > {FEW_ENTRIES}"
    return occurrences.withColumn("common", expr(is_common))


def _assign_tiles(
    probes: DataFrame, index: DataFrame, min_block_size: int, temp_store: TempTableStore
) -> tuple[DataFrame, DataFrame]:
    """Add `tile` to both sides so that a probe and an entry with the same key share exactly one.

    A key with more than one task's share of all pairs is split into a grid of tiles of that size.
    More tiles, or fewer than `min_block_size` rows per side, would only increase row replication.
    """
    sides = probes.select("key", lit(True).alias("probing"))
    sides = sides.union(index.select("key", lit(False)))
    count_exprs = ("count_if(probing) AS probes", "count_if(NOT probing) AS entries")
    key_counts = sides.groupBy("key").agg(*map(expr, count_exprs))
    key_counts = temp_store.stored(
        key_counts.filter("probes > 0 AND entries > 0"), "segment-blocks"
    )
    n_pairs = expr("double(probes) * entries")
    pairs_per_task = (
        key_counts.agg(F.sum(n_pairs)).first()[0] or 1
    ) / get_shuffle_partitions(probes)

    def count_blocks(count_col: str) -> Column:
        balanced_blocks = least(
            col(count_col) / min_block_size, sqrt(n_pairs / pairs_per_task)
        )
        return ceil(greatest(balanced_blocks, col(count_col) / _MAX_PER_BLOCK))

    grid = key_counts.select(
        "key",
        expr("probes + entries AS uses"),
        count_blocks("probes").alias("probe_blocks"),
        count_blocks("entries").alias("index_blocks"),
    )

    def replicate_to_tiles(
        side: DataFrame, side_name: str, other_name: str
    ) -> DataFrame:
        blocks = {
            f"{side_name}_block": pmod(xxhash64("number"), f"{side_name}_blocks"),
            f"{other_name}_block": expr(
                f"explode(sequence(0, {other_name}_blocks - 1))"
            ),
        }
        tile = xxhash64("key", "probe_block", "index_block").alias("tile")
        return (
            _join_keys(side.drop("uses"), grid)
            .withColumns(blocks)
            .select(tile, *side.columns)
        )

    return replicate_to_tiles(probes, "probe", "index"), replicate_to_tiles(
        index, "index", "probe"
    )


def _join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return join_groups(df, keys, ["key"], "uses", ["number"], BROADCAST_BYTES)


def _entry(*extra_cols: str) -> Column:
    return struct("number", "length", "start", "segment", *extra_cols)


def _is_aligned(match: LineMatch) -> Column:
    """Check whether a candidate pair could match. Repeated keys have no single offset to check."""
    length_diff = expr("abs(length - earlier.length)")
    similar_length = length_diff <= match.budget(greatest("length", "earlier.length"))
    is_feasible = when(expr("repeats OR earlier.repeats"), similar_length).otherwise(
        _fits(match)
    )
    return expr("earlier.number < number") & is_feasible & _leads_within_edits(match)


def _is_newly_aligned(match: LineMatch) -> Column:
    return ~_is_previously_aligned() & _is_aligned(match)


def _is_previously_aligned() -> Column:
    """Check whether two lines aligned at this segment are also aligned at the previous one."""
    in_range = "earlier.segment > greatest(abs(start - earlier.start), 1)"
    return expr(
        f"run = earlier.run AND {in_range} AND NOT (repeats OR earlier.repeats)"
    )


def _leads_within_edits(match: LineMatch) -> Column:
    """Check whether the leads of a shared key differ by at most one edit per segment they span.

    Truncating them to the same length can double the distance. The first segment has no lead to
    compare, so it counts only if edits could affect every other segment.
    """
    segment = col("earlier.segment")
    length = col("earlier.length")
    no_extra_segment = match.last_segment(length) <= match.budget(
        greatest("length", length)
    )
    max_edits = least(
        segment, ceil(_LEAD_CHARS / match.segment_size(length)).cast("int")
    )
    max_edits = when(
        greatest("start", "earlier.start") > _LEAD_CHARS, 2 * max_edits
    ).otherwise(max_edits)
    distance = call_function("levenshtein", col("lead"), col("earlier.lead"), max_edits)
    return ((segment > 0) | no_extra_segment) & (
        expr("lead = earlier.lead") | (distance >= 0)
    )


def _fits(match: LineMatch) -> Column:
    """Check whether the edit budget covers the length differences before and after a shared key.

    In a match, one unedited segment has an edit per preceding segment; a second has one fewer.
    """
    prefix_diff = col("start") - col("earlier.start")
    suffix_diff = col("length") - col("earlier.length") - prefix_diff
    budget = match.budget(greatest("length", "earlier.length"))
    segment = col("earlier.segment")
    prefix_edits = greatest(segment - 1, F.abs(prefix_diff))
    return (F.abs(prefix_diff) <= segment) & (
        prefix_edits + F.abs(suffix_diff) <= budget
    )


def _verify_candidate_pairs(
    candidates: DataFrame, earlier_col: str, lines: DataFrame, match: LineMatch
) -> DataFrame:
    """Return the `number` and `place` of each line that matches a candidate in `earlier_col`."""
    with TempTableStore() as temp_store:
        pairs = candidates.selectExpr(
            "number AS later", f"{earlier_col} AS number"
        ).distinct()
        pairs = temp_store.stored(pairs, "pairs")
        line_numbers = pairs.select("number").union(pairs.select("later"))
        lines = temp_store.stored(
            _filter_by_line_number(lines, line_numbers), "paired-lines"
        )
        earlier_lines = pairs.join(lines, "number")
        earlier_lines = earlier_lines.selectExpr(
            "later AS number", "struct(length, line) AS earlier"
        )
        matched = _semi_join(lines, earlier_lines, "number", _is_near_match(match))
        return stored(matched.select("number", "place"), "near-lines")


def _verify_candidate_groups(
    groups: DataFrame, lines: DataFrame, match: LineMatch, temp_store: TempTableStore
) -> DataFrame:
    """Return the `number` and `place` of each probing line with an earlier match in its group.

    A line with no match is still compared with the whole group, prefiltered by character histogram.
    """
    groups = temp_store.stored(
        with_char_histogram(groups.join(lines, "number"), "line", "tally"),
        "crowd-lines",
    )
    entry = struct("number", "length", "line", "tally").alias("earlier")
    members = groups.filter("NOT seeks").select("key", "number", entry)
    probes, members = _assign_tiles(
        groups.filter("seeks"), members, _TEXTS_PER_BLOCK, temp_store
    )
    budget = match.budget(greatest("length", "earlier.length"))
    is_candidate = expr("earlier.number < number") & (
        expr("abs(length - earlier.length)") <= budget
    )
    is_candidate &= (
        edit_distance_lower_bound(col("tally"), col("earlier.tally")) <= budget
    )
    is_match = when(is_candidate, _is_near_match(match))
    matched = _semi_join(probes, members.select("tile", "earlier"), "tile", is_match)
    return stored(matched.select("number", "place").distinct(), "near-lines")


def _is_near_match(match: LineMatch) -> Column:
    budget = match.budget(greatest("length", "earlier.length"))
    return within_budget(col("line"), col("earlier.line"), budget, match.edits)


def _semi_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Left semi join on `key` and `condition`, stopping at the first match for each row.

    Comparing costs far more than reading, so partitions are not coalesced by their size in bytes.
    """
    right = right.withColumnRenamed(key, "offered").repartition(
        get_shuffle_partitions(left), "offered"
    )
    return left.join(
        right.hint("merge"), expr(f"{key} = offered") & condition, "left_semi"
    )
