"""Finding benchmark items inside training documents, in SQL functions only.

1. Windows slide over every document and get SimHash fingerprints. Their sizes follow the items':
   the run that any leak leaves intact is rounded down to a short ladder, so one pass serves all.
2. An equi-join on blocks of bits finds every item window within a Hamming radius.
3. Every stretch around a hit is compared with the item on their real shingles, each weighted by how
   few items have it, and the best one counts.

Words are runs of letters and digits, lower-cased, so case, spacing and punctuation hide nothing.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    log1p,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.joins import get_broadcast_row_limit, filter_by_keys
from tillhouse.llm.simhash import build_block_keys, compute_window_fingerprints
from tillhouse.llm.tasks import sanitize_text
from tillhouse.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_WEIGHT_UNIT = 1000


@dataclass(frozen=True)
class LeakSearchConfig:
    """A document leaks an item if one stretch of it has `threshold` of the item's shingle weight.

    A shingle of `width` words that `d` of `n` items have weighs `ln(1 + n / d)`. The stretch is as
    long as the item, plus `slack` of that at both ends for inserted words.

    One changed word moves a fingerprint by more than a practical `radius`. So an item is looked for
    with the largest of the window `sizes` that fits into the run that every leak of it has intact,
    wherever that starts, given the `stride` of the documents' windows. The size that fits into one
    shingle is always among them. An item shorter than a shingle is no evidence and is ignored.

    More `n_blocks` mean more keys per window but fewer chance hits, which suits large benchmarks.
    """

    width: int = 5
    threshold: float = 0.75
    slack: float = 0.125
    sizes: tuple[int, ...] = (4, 5, 7, 11, 19, 31)
    stride: int = 2
    radius: int = 3
    n_blocks: int = 4

    def __post_init__(self):
        if self.stride > self.width:
            raise ValueError("a stride longer than a shingle would step over leaks")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """From `docs` (doc_id, text) and `benchmark` (item_id, text) to a row per leaked item.

    The columns are doc_id, item_id, `similarity` and `first_word`, the place of the best match's
    first shingle. Null and empty texts leak nothing. Null ids are reported as they are, repeated
    rows count once, and equally good matches go to the earlier. Other columns are ignored.
    """
    leaks = _compute_leaks(docs, benchmark, search)
    return leaks.select("doc.doc_id", "item_id", "similarity", "first_word")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """(doc_id, contaminated, n_items, item_id, similarity) for every row of `docs`.

    `item_id` and `similarity` are those of the best leak as in `find_leaks`, with ties to the lower
    item. A clean document has null and 0.
    """
    worst = F.min(struct(-col("similarity"), "item_id"))["item_id"]
    per_doc = materialize(
        _compute_leaks(docs, benchmark, search)
        .groupBy("doc")
        .agg(
            count("*").alias("n"),
            worst.alias("item_id"),
            F.max("similarity").alias("best"),
        )
    )
    return (
        docs.select(_row_key(docs).alias("doc"))
        .join(per_doc, "doc", "left")
        .select(
            "doc.doc_id",
            isnotnull("n").alias("contaminated"),
            coalesce("n", lit(0)).alias("n_items"),
            "item_id",
            coalesce("best", lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """The rows of `docs` that leak no item, as in `find_leaks`, with all their columns."""
    return filter_by_keys(
        docs,
        _row_key(docs),
        _compute_leaks(docs, benchmark, search).select("doc"),
        "anti",
    )


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart even if their ids are null or equal."""
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("version"))


def _words() -> Column:
    return regexp_extract_all(lower(sanitize_text("text")), lit(WORD_PATTERN), 0)


def _word_ngrams(length: int) -> Column:
    """Every run of `length` of the `words`, in order. Fewer words make one shorter run."""
    starts = sequence(lit(1), greatest(F.size("words") - length + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice("words", start, length), " ")
    )


def _explode_shingles(width: int) -> Column:
    """One row for each distinct shingle of `words`."""
    return explode(array_distinct(_word_ngrams(width))).alias("shingle")


def _span_length(search: LeakSearchConfig) -> Column:
    """The length of a stretch for the item with these `words`."""
    return F.size("words") + 2 * ceil(F.size("words") * search.slack).cast("int")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    texts = docs.select(_row_key(docs).alias("doc"), "text")
    item = xxhash64("item_id", "text").alias("item")
    items = materialize(
        benchmark.select(item, "item_id", _words().alias("words")).distinct()
    )
    weights = _weights(items, search)
    places = _find_candidates(texts, _build_item_index(items, weights, search), search)

    section = F.slice("words", col("first") + 1, col("span") + search.width - 1)
    listed = collect_list(struct("item", "span", "first")).alias("places")
    shingles = (
        filter_by_keys(texts, texts["doc"], places.select("doc"))
        .dropDuplicates(["doc"])
        .join(places.groupBy("doc").agg(listed).hint("merge"), "doc")
        .select("doc", "places", _words().alias("words"))
        .select("doc", "words", inline("places"))
        .select("doc", "item", "span", "first", section.alias("words"))
        .select("*", posexplode(_word_ngrams(search.width)).alias("pos", "shingle"))
        .select(
            "doc", "item", "span", "shingle", (col("first") + col("pos")).alias("start")
        )
    )
    best = F.min(struct(-col("similarity"), "first_word"))["first_word"]
    return (
        _score_spans(shingles.join(weights, ["item", "shingle"]), search)
        .filter(col("similarity") >= search.threshold)
        .groupBy("doc", "item_id")
        .agg(F.max("similarity").alias("similarity"), best.alias("first_word"))
    )


def _score_spans(matches: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """(doc, item_id, first_word, similarity) for the stretch from each matching shingle on.

    No other stretch can be better than all of these. As a stretch slides along, a match enters it
    once it is within reach and the same shingle's previous match has left, so one running sum
    scores them all and counts no shingle twice.
    """
    repeats = Window.partitionBy("doc", "item", "shingle").orderBy("start")
    within_reach = col("start") + search.width - col("span")
    entry = greatest(within_reach, lag("start").over(repeats) + 1)

    def change(place: str, leaves: bool) -> Column:
        return struct(col(place).alias("first_word"), lit(leaves).alias("leaves"))

    sliding = Window.partitionBy("doc", "item").orderBy("first_word", "leaves")
    weight = col("weight")
    left = F.sum(when(col("leaves"), -weight).otherwise(weight)).over(sliding)
    return (
        matches.withColumn("entry", entry)
        .select("*", inline(array(change("entry", False), change("start", True))))
        .withColumn("similarity", (left + weight) / col("total"))
        .filter("leaves")
        .select("doc", "item_id", "first_word", "similarity")
    )


def _weights(items: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """(item, item_id, shingle, weight, total), in whole numbers so that sums are exact."""
    shingles = items.select("item", "item_id", _explode_shingles(search.width))
    weight = F.round(log1p(items.count() / count("*")) * _WEIGHT_UNIT).cast("long")
    weighted = shingles.join(
        shingles.groupBy("shingle").agg(weight.alias("weight")), "shingle"
    )
    totals = weighted.groupBy("item").agg(F.sum("weight").alias("total"))
    return materialize(weighted.join(totals, "item"))


def _explode_window_keys(
    windows: DataFrame, sizes: list[int], search: LeakSearchConfig
) -> DataFrame:
    """Repeat each window for every `key` of every size, with that `size` and its `fingerprint`."""
    prints = [col(f"fingerprint_{size}") for size in sizes]
    keys = [
        build_block_keys(*sized, search.radius, search.n_blocks)
        for sized in zip(prints, sizes)
    ]

    def per_size(values: list[Column]) -> Column:
        ends = accumulate(map(len, keys))
        return coalesce(
            *(when(col("pos") < end, own) for end, own in zip(ends, values))
        )

    return (
        windows.select("*", posexplode(array(*chain(*keys))).alias("pos", "key"))
        .withColumn("size", per_size([lit(size) for size in sizes]))
        .withColumn("fingerprint", per_size(prints))
    )


def _compute_intact_run_bounds(
    items: DataFrame, weights: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """(item, words, needed, n_runs, intact): every leak has `intact` of the words in a row.

    Even with the heaviest shingles, a leak takes `needed` of them. Each break between two runs
    wastes `gap` of the stretch's shingles: `width` - 1, less the words by which the runs overlap,
    which the item must then have twice. That allows `n_runs` at most, which bounds the longest.
    """
    by_weight = Window.partitionBy("item").orderBy(desc("weight"), "shingle")
    heavier = F.sum("weight").over(by_weight) - col("weight")
    fewest = (
        weights.withColumn("share", heavier / col("total"))
        .groupBy("item")
        .agg(count_if(col("share") < search.threshold).alias("needed"))
    )
    overlaps = map(_word_ngrams, range(1, search.width))
    unrepeated = (F.size(array_distinct(runs)) == F.size(runs) for runs in overlaps)
    spare = _span_length(search) - search.width + 1 - col("needed")
    n_runs = floor(try_divide(spare, "gap")) + 1
    in_a_row = greatest(ceil(col("needed") / col("n_runs")), lit(1))
    return (
        items.filter(F.size("words") >= search.width)
        .withColumn("gap", sum((own.cast("int") for own in unrepeated), lit(0)))
        .join(fewest, "item")
        .select("item", "words", "needed", n_runs.alias("n_runs"))
        .withColumn("intact", in_a_row + search.width - 1)
    )


def _build_item_index(
    items: DataFrame, weights: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """(key, item_size, item_print, item, span, least_hits) for each distinct window of an item.

    Every leak has `least_hits` intact windows: one for each `stride` of its shingles, but for those
    too near the end of a run for a window to fit.
    """
    ladder = sorted({search.width - search.stride + 1, *search.sizes})
    room = col("intact") - search.stride + 1
    fitting = array_max(F.filter(lit(ladder), lambda size: size <= room))
    at_ends = col("n_runs") * (col("fitting") + search.stride - 1 - search.width)
    least_hits = ceil((col("needed") - coalesce(at_ends, lit(0))) / search.stride)
    sized = materialize(
        _compute_intact_run_bounds(items, weights, search)
        .withColumns(
            {
                "n_words": F.size("words"),
                "span": _span_length(search),
                "fitting": fitting,
            }
        )
        .select(
            "item",
            "n_words",
            "span",
            "fitting",
            least_hits.alias("least_hits"),
            "words",
        )
    )
    return materialize(
        _explode_window_keys(compute_window_fingerprints(sized, ladder), ladder, search)
        .filter("size = fitting")
        .filter("start + size <= n_words")
        .select("key", "size", "fingerprint", "item", "span", "least_hits")
        .distinct()
        .withColumnsRenamed({"size": "item_size", "fingerprint": "item_print"})
    )


def _find_candidates(
    texts: DataFrame, index: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """(doc, item, span, first) for the sections around the windows that lie within the radius.

    Document windows are never shuffled. The index is broadcast, in as many slices as its measured
    size needs, with one pass over the documents for each.
    """
    n_entries = dict(index.groupBy("item_size").count().collect())
    n_slices = max(
        1, -(-sum(n_entries.values()) // get_broadcast_row_limit(texts.sparkSession))
    )
    sizes = sorted(n_entries) or [search.sizes[0]]
    words = texts.select("doc", _words().alias("words"))
    windows = _explode_window_keys(
        compute_window_fingerprints(words, sizes, search.stride), sizes, search
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_print")))
    slice_of = pmod(xxhash64("key", "item", "item_print"), lit(n_slices))

    def search_slice(number: int) -> DataFrame:
        entries = broadcast(index.filter(slice_of == number))
        hits = windows.join(entries, "key").filter(distance <= search.radius)
        return materialize(
            hits.select("doc", "item", "span", "least_hits", "start").distinct()
        )

    return _find_candidate_sections(
        reduce(DataFrame.union, map(search_slice, range(n_slices))).distinct()
    )


def _find_candidate_sections(hits: DataFrame) -> DataFrame:
    """The `first` word of each section of `span` words that a leak can reach into.

    All hits of such a leak lie in that section or the two beside it. However repetitive a text is,
    a section is read once per item, so verifying takes time in step with the text's length.
    """
    own = col("start") - col("start") % col("span")
    span = col("span")
    return materialize(
        hits.withColumn("first", explode(array(own - span, own, own + span)))
        .groupBy("doc", "item", "span", "least_hits", "first")
        .agg(count("*").alias("n_hits"))
        .filter((col("first") >= 0) & (col("n_hits") >= col("least_hits")))
        .select("doc", "item", "span", "first")
    )
