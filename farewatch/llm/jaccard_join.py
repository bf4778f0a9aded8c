"""Exact Jaccard similarity self-join of documents on their word n-grams, using prefix trees."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from farewatch.functions.columns import column
from farewatch.llm.links import self_join_cells, with_components
from farewatch.llm.prefix_tree import OrderedSets, PrefixTree
from farewatch.llm.ragged import RaggedArray, run_start_mask
from farewatch.llm.texts import (
    TokenizedTexts,
    mix_hash,
    to_python_strings,
    with_text_columns,
)
from farewatch.operators.ordering import with_running_total
from farewatch.operators.skew import LookupTable, join_skew_aware
from farewatch.sources.workspace import materialize

# Fixed overhead of storing a set in a prefix tree, measured in elements.
_PER_SET_COST = 64


def group_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    tree_elements: int = 2**18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents by linking every pair whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are represented by 64-bit hashes.

    1. Deduplicate identical sets, and prune sets with too many unique shingles to match any other set.
    2. Sort the shingles of each remaining set in one global order, by ascending document frequency.
    3. Partition the sets into tries of about `tree_elements` elements. Each set probes its own trie and every
       earlier trie that shares an element of its prefix. No match is missed, and trie size never affects the result.

    Returns one row per id: `doc_id`, `n_rows` (input rows with that id), `n_shingles`, `n_links` (other documents
    matched directly), `component_id` (the smallest id in its connected component) and `kept` (whether that is its id).

    A text with fewer than `shingle_words` words forms a single shingle. A null, empty or blank text has no shingles
    and matches nothing. Texts are never truncated, and the threshold is inclusive. Rows with a null id are dropped;
    for duplicate ids, the set with the smallest digest is used. Empty input gives empty output, and other columns
    are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must lie in (0, 1]")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    ).where("id IS NOT NULL")
    # Sample enough of the hash range to prune a set when about two thirds of its shingles occur in no other set.
    sample_fraction = min(1.0, 1.5 * (1 - threshold) + 0.02)
    sampled = materialize(
        _with_shingles(texts, shingle_words, sample_fraction), "shingles"
    )
    deduplicated = sampled.groupBy("id").agg(
        F.min(struct("digest", "size")).alias("chosen"), count("*").alias("n_rows")
    )
    doc_digests = materialize(deduplicated.select("id", "n_rows", "chosen.*"), "items")
    by_digest = doc_digests.where("digest IS NOT NULL").groupBy("digest", "size")
    distinct_sets = materialize(
        by_digest.agg(F.min("id").alias("id"), count("*").alias("copies")), "originals"
    )

    candidates = LookupTable(
        _filter_candidates(distinct_sets, sampled, min_similarity).selectExpr(
            "id", "copies", "digest AS wanted"
        ),
        ["id"],
    )
    sets = (
        _with_shingles(candidates.pick(texts), shingle_words, 1.0)
        .where("digest = wanted")
        .dropDuplicates(["id"])
    )
    ordered_sets = _order_by_frequency(
        materialize(sets.drop("digest", "wanted"), "sets"), min_similarity
    )

    def probe_tree(
        tile: pa.Table, n_indexed: int, first_probe: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return PrefixTree(_to_ordered_sets(tile), n_indexed).matches(
            first_probe, min_similarity
        )

    link_stats = self_join_cells(
        _assign_to_trees(ordered_sets, tree_elements),
        probe_tree,
        tree_elements * 3 // 2,
    )
    return with_components(doc_digests, distinct_sets, link_stats).withColumnsRenamed(
        {"id": "doc_id", "size": "n_shingles"}
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    vocab, word_ids = TokenizedTexts.of_texts(pc.ascii_lower(texts))
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_strings(vocab.cast(pa.binary()))),
        np.uint64,
        len(vocab),
    )
    word_hashes = vocab_hashes[word_ids.values]
    positions = word_ids.places()
    n_remaining = np.repeat(word_ids.lengths, word_ids.lengths) - positions
    hashes = mix_hash(word_hashes)
    for offset in range(1, shingle_words):
        hashes[:-offset] += word_hashes[offset:] * (n_remaining[:-offset] > offset)
        hashes = mix_hash(hashes)
    shingles = RaggedArray(hashes.view(np.int64), word_ids.offsets).where(
        (n_remaining >= shingle_words) | (positions == 0)
    )
    for doc_shingles in np.split(shingles.values, shingles.offsets[1:-1]):
        doc_shingles.sort()
    return shingles.where(run_start_mask(shingles.values, shingles.rows()))


def _with_shingles(
    texts: DataFrame, shingle_words: int, sample_fraction: float
) -> DataFrame:
    """Replace `text` with its set's `size`, `digest` and the `shingles` in the lowest `sample_fraction` of the hash range."""
    max_hash = int(sample_fraction * 2**64) - 2**63 - 1

    def compute_shingle_columns(batch: pa.Array) -> tuple:
        sets = compute_shingle_sets(batch, shingle_words)
        per_doc = np.split(sets.values, sets.offsets[1:-1])
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in per_doc
        ]
        return sets.lengths, digests, sets.where(sets.values <= max_hash).to_arrow()

    return with_text_columns(
        texts,
        "text",
        "size long, digest binary, shingles array<long>",
        compute_shingle_columns,
    ).drop("text")


def _can_meet_threshold(max_overlap: Column, min_similarity: Fraction) -> Column:
    """Return whether a set can reach `min_similarity` if at most `max_overlap` of its shingles occur in other sets."""
    return (
        max_overlap * min_similarity.denominator
        >= col("size") * min_similarity.numerator
    )


def _filter_candidates(
    distinct_sets: DataFrame, sampled: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Drop the sets whose sampled shingles prove that they cannot match any other set.

    Every document lists all its shingles in the sampled hash range, so a shingle listed by only one set is unique to it.
    """
    set_key = xxhash64("digest").alias("owner")
    postings = sampled.select(set_key, "shingles").select(
        "owner", explode("shingles").alias("shingle")
    )
    key_ranges = postings.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    unique_counts = (
        key_ranges.where("owner = last")
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )
    sets_with_counts = distinct_sets.select("*", set_key).join(
        unique_counts, "owner", "left"
    )
    return sets_with_counts.where(
        _can_meet_threshold(col("size") - coalesce("n_private", lit(0)), min_similarity)
    )


def _order_by_frequency(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return each set that can still match, with its shared shingles as `elements` (n_sets, holders, weight), rarest first.

    Shingles that occur in exactly the same sets are merged into one weighted element, keyed by a hash of those set
    ids (`holders`), so a shared passage costs no more than a single shingle. Shingles unique to one set would sort
    first and are omitted. Two similar sets always share an element of their `prefix`, and are likely to have the
    same minimum shared shingle hash (`smallest`).
    """
    postings = sets.select("id", explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("n_sets"), bit_xor(xxhash64("id")).alias("holders")
    )
    by_element = join_skew_aware(
        postings, doc_freqs.where("n_sets > 1"), ["shingle"]
    ).groupBy("id", "n_sets", "holders")
    weighted_elements = by_element.agg(
        count("*").alias("weight"), F.min("shingle").alias("smallest")
    )
    element_lists = weighted_elements.groupBy("id").agg(
        sort_array(collect_list(struct("n_sets", "holders", "weight"))).alias(
            "elements"
        ),
        F.sum("weight").alias("n_shared"),
        F.min("smallest").alias("smallest"),
    )

    def extend_prefix(acc: Column, element: Column) -> Column:
        length, remaining_weight = acc[0], acc[1]
        return array(
            length + _can_meet_threshold(remaining_weight, min_similarity).cast("long"),
            remaining_weight - element["weight"],
        )

    prefix_length = aggregate(
        "elements", array(lit(0).cast("long"), "n_shared"), extend_prefix
    )[0]
    candidates = element_lists.join(sets.drop("shingles"), "id").where(
        _can_meet_threshold(col("n_shared"), min_similarity)
    )
    return materialize(
        candidates.withColumn(
            "prefix", F.slice("elements.holders", 1, prefix_length.cast("int"))
        ),
        "ordered",
    )


def _assign_to_trees(ordered_sets: DataFrame, tree_elements: int) -> DataFrame:
    """Assign each set to one tree (`cell`) and replicate it as a probe (`is_visitor`) to earlier trees sharing a prefix element."""
    with_cost = ordered_sets.withColumn(
        "cost", size("elements").cast("long") + _PER_SET_COST
    )
    with_offsets = with_running_total(with_cost, [], ["smallest", "id"], col("cost"))
    indexed_sets = materialize(
        with_offsets.withColumn("cell", floor(col("before") / tree_elements)),
        "residents",
    )
    prefix_postings = indexed_sets.select(
        "id", "cell", explode("prefix").alias("element")
    )
    cells_by_element = (
        prefix_postings.groupBy("element")
        .agg(collect_set("cell").alias("cells"))
        .where(size("cells") > 1)
    )
    earlier_cells = array_distinct(
        flatten(
            collect_set(F.filter("cells", lambda other_cell: other_cell < col("cell")))
        )
    )
    probe_cells = (
        join_skew_aware(prefix_postings, cells_by_element, ["element"])
        .groupBy("id")
        .agg(earlier_cells.alias("cells"))
    )
    probe_sets = indexed_sets.join(probe_cells, "id").withColumn(
        "cell", explode("cells")
    )
    output_cols = ["cell", "cost", "id", "copies", "size", "elements"]
    return indexed_sets.select(*output_cols, lit(False).alias("is_visitor")).union(
        probe_sets.select(*output_cols, lit(True))
    )


def _to_ordered_sets(tile: pa.Table) -> OrderedSets:
    """Convert a tile to `OrderedSets`, encoding each element as its dense rank in the global order."""
    element_lists = tile["elements"].combine_chunks()
    n_sets, element_keys, weights = (
        field.to_numpy() for field in element_lists.flatten().flatten()
    )
    order = np.lexsort((element_keys, n_sets))
    is_run_start = run_start_mask(n_sets[order], element_keys[order])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    elements = RaggedArray.of_lengths(
        ranks, pc.list_value_length(element_lists).to_numpy()
    )
    return OrderedSets(elements, weights[order[is_run_start]], tile["size"].to_numpy())
