"""Build and compare Merkle trees of documents using only built-in Spark functions.

A text is split into sections, paragraphs and sentences. Every node has a ``length`` in code points
and a SHA-256 ``hash``, computed from the text for a sentence and from the hashes of its
``children`` otherwise. Every character is covered, so equal roots imply equal texts, and an edit
changes only the hashes on its path to the root.

A paragraph includes its trailing line breaks. A section ends at a blank line, or after one in eight
paragraphs, selected by hash. Section boundaries are therefore content-defined rather than
positional, and inserting a paragraph leaves the other sections unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from carestrata.llm.common.arrays import exclusive_scan, bind_once
from carestrata.llm.common.batches import with_struct_fields
from carestrata.operators.frames import column, add_row_id

LEVELS = ("section", "paragraph", "sentence")

_PARAGRAPH_PATTERN = r"[^\n]*+\n[\r\n]*+|[^\n]++"
# Split lists and other unpunctuated text every 256 characters to keep edits local.
_SENTENCE_PATTERN = r"[^.!?。]{0,256}+[.!?。]++\s*+|[^.!?。]{1,256}+"
_BLANK_LINE_SUFFIXES = ("\n\n", "\n\r\n")
# A paragraph whose hash sorts before this value ends a section.
_SECTION_END_HASHES = "2"


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text. A null or empty text gives a root without children."""

    def build_sections(paragraphs: Column) -> Column:
        return bind_once(
            transform(paragraphs, _build_paragraph_node),
            lambda nodes: _build_section_nodes(paragraphs, nodes),
        )

    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH_PATTERN), 0)
    return _build_parent_node(bind_once(paragraphs, build_sections))


def with_fingerprints(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add each text's Merkle ``tree`` and its root hash as ``fingerprint``.

    Equal texts, including duplicate rows, get equal fingerprints. A null text is treated as empty,
    and long texts are never truncated. Existing columns with these two names are replaced and all
    others are preserved. Empty input gives an empty result.
    """

    def build_fields(tree: Column) -> Column:
        return struct(tree["hash"].alias("fingerprint"), tree.alias("tree"))

    return with_struct_fields(
        docs, bind_once(build_merkle_tree(column(text)), build_fields)
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice similarity (0 to 1) of two trees' distinct sentences.

    Equal root hashes short-circuit to 1, including for two empty texts.
    """

    def get_sentence_keys(root: Column) -> Column:
        leaves = flatten(flatten(root["children"]["children"])["children"])
        return transform(
            leaves, lambda leaf: concat_ws(":", leaf["length"], leaf["hash"])
        )

    def sum_lengths(sentence_keys: Column) -> Column:
        lengths = transform(
            sentence_keys, lambda key: substring_index(key, ":", 1).cast("double")
        )
        return aggregate(lengths, lit(0.0), lambda total, length: total + length)

    def compute_dice(key_arrays: Column) -> Column:
        shared_length = sum_lengths(array_intersect(key_arrays[0], key_arrays[1]))
        return (
            2
            * shared_length
            / (
                sum_lengths(array_distinct(key_arrays[0]))
                + sum_lengths(array_distinct(key_arrays[1]))
            )
        )

    def compare(roots: Column) -> Column:
        leaf_similarity = bind_once(transform(roots, get_sentence_keys), compute_dice)
        return when(roots[0]["hash"] == roots[1]["hash"], 1.0).otherwise(
            leaf_similarity
        )

    return bind_once(array(tree, other), compare)


def locate_edits(
    pairs: DataFrame, old: str, new: str, *, key: str = "doc_id"
) -> DataFrame:
    """Diff the trees in columns ``old`` and ``new``, returning one row per changed sentence.

    Only subtrees whose hash is missing from the other tree are traversed, so moved or repeated text
    is not reported as an edit. Each row has the ``key``, the ``change`` (``removed`` from the old
    text or ``added`` to the new one), the zero-based ``section``, ``paragraph`` and ``sentence``
    indices within their parents, and the ``start`` and exclusive ``end`` offsets in code points. A
    null tree is treated as an empty text, and rows with duplicate keys are compared independently.
    """
    trees = pairs.select(*map(column, (key, old, new))).toDF("key", "removed", "added")
    roots_differ = ~col("removed.hash").eqNullSafe(col("added.hash"))
    changed = add_row_id(trees.filter(roots_differ), "pair")
    nodes = changed.unpivot(["pair", "key"], ["removed", "added"], "change", "node")
    nodes = nodes.repartition("pair").withColumn("start", lit(0))
    hash_window = Window.partitionBy("pair", "node.hash")
    is_unmatched = F.min("change").over(hash_window) == F.max("change").over(
        hash_window
    )
    children = col("node.children")
    child = col("child")
    children_with_offsets = arrays_zip(
        children.alias("node"), exclusive_scan(children["length"]).alias("offset")
    )
    for level in LEVELS:
        nodes = (
            nodes.select("*", posexplode(children_with_offsets).alias(level, "child"))
            .withColumns(
                {"node": child["node"], "start": col("start") + child["offset"]}
            )
            .drop("child")
            .withColumn("one_sided", is_unmatched)
            .filter("one_sided")
        )
    end = (col("start") + col("node.length")).alias("end")
    return nodes.select(col("key").alias(key), "change", *LEVELS, "start", end)


def _build_paragraph_node(text: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return struct(
            sha2(sentence, 256).alias("hash"), F.length(sentence).alias("length")
        )

    return _build_parent_node(
        transform(regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0), build_leaf)
    )


def _build_section_nodes(paragraphs: Column, nodes: Column) -> Column:
    def get_section_end(text: Column, i: Column) -> Column:
        is_section_end = (nodes[i]["hash"] < _SECTION_END_HASHES) | (
            i + 1 == size(nodes)
        )
        for suffix in _BLANK_LINE_SUFFIXES:
            is_section_end |= text.endswith(suffix)
        return when(is_section_end, i + 1)

    def split_sections(bounds: Column) -> Column:
        def build_section(end: Column, i: Column) -> Column:
            return _build_parent_node(F.slice(nodes, bounds[i] + 1, end - bounds[i]))

        return transform(F.slice(bounds, 2, size(bounds)), build_section)

    section_ends = F.filter(
        transform(paragraphs, get_section_end), lambda end: end.isNotNull()
    )
    return bind_once(concat(array(lit(0)), section_ends), split_sections)


def _build_parent_node(children: Column) -> Column:
    def build_node(children: Column) -> Column:
        length = aggregate(
            children, lit(0), lambda total, child: total + child["length"]
        )
        digest = sha2(array_join(children["hash"], ""), 256)
        return struct(
            digest.alias("hash"), length.alias("length"), children.alias("children")
        )

    return bind_once(children, build_node)
