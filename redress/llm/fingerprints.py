"""Merkle tree document fingerprints, computed using only built-in Spark functions.

Leaves are the SHA-256 hashes of newline-delimited paragraphs. A section hashes consecutive leaves,
and the root hashes the sections. Section boundaries are content-defined (a blank paragraph, or the
one in eight whose hash is below a threshold), so an edit leaves surrounding sections unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.core import let
from redress.llm.tables import store, text_or_empty

_HASH_DIGITS = 64
_SECTION_BOUNDARY_THRESHOLD = "2"


def merkle_tree(text: Column | str) -> Column:
    """Build a struct of ``root``, ``sections`` (hash, first, size) and ``paragraphs`` (hash, n_chars).

    Roots are equal if and only if the texts are. Null and empty texts both yield one empty paragraph.
    """

    def build_leaf(paragraph: Column) -> Column:
        return F.struct(
            _hash_node("p", paragraph).alias("hash"),
            F.length(paragraph).alias("n_chars"),
        )

    def build_tree(leaves: Column, sections: Column) -> Column:
        root = _hash_node("d", F.array_join(sections["hash"], ""))
        return F.struct(
            root.alias("root"), sections.alias("sections"), leaves.alias("paragraphs")
        )

    return let(
        F.transform(F.split(text_or_empty(text), "\n"), build_leaf),
        lambda leaves: let(
            _build_sections(leaves), lambda sections: build_tree(leaves, sections)
        ),
    )


def _hash_node(level: str, content: Column) -> Column:
    """Hash with a level prefix for domain separation between paragraphs, sections and documents."""
    return F.sha2(F.concat(F.lit(level), content), 256)


def _build_sections(leaves: Column) -> Column:
    def is_boundary(end: Column) -> Column:
        last = F.element_at(leaves, end)
        return (
            (end == F.size(leaves))
            | (last["n_chars"] == 0)
            | (last["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def build_section(start: Column, end: Column) -> Column:
        hashes = F.array_join(F.slice(leaves, start + 1, end - start)["hash"], "")
        return F.struct(
            _hash_node("s", hashes).alias("hash"),
            start.alias("first"),
            (end - start).alias("size"),
        )

    return let(
        F.filter(F.sequence(F.lit(1), F.size(leaves)), is_boundary),
        lambda ends: F.transform(
            ends, lambda end, i: build_section(F.zeroifnull(F.get(ends, i - 1)), end)
        ),
    )


def likeness(tree: Column, other: Column) -> Column:
    """Return the length-weighted Jaccard similarity (0 to 1) of two trees' paragraph sets."""

    def encode_leaves(root: Column) -> Column:
        return F.transform(
            root["paragraphs"], lambda p: F.concat(p["hash"], p["n_chars"] + 1)
        )

    def sum_weights(leaves: Column) -> Column:
        lengths = F.transform(
            leaves, lambda x: F.substr(x, F.lit(_HASH_DIGITS + 1)).cast("long")
        )
        return F.aggregate(
            lengths, F.lit(0).cast("long"), lambda total, length: total + length
        )

    intersection_weight = sum_weights(
        F.array_intersect(encode_leaves(tree), encode_leaves(other))
    )
    union_weight = sum_weights(F.array_union(encode_leaves(tree), encode_leaves(other)))
    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        intersection_weight / union_weight
    )


def first_edit(tree: Column, other: Column) -> Column:
    """Return the zero-based index of the first differing paragraph, or null if the trees are equal.

    Only the first differing subtree is traversed.
    """

    def find_first_mismatch(hashes: Column, other_hashes: Column) -> Column:
        return (
            F.array_position(
                F.zip_with(hashes, other_hashes, lambda a, b: a.eqNullSafe(b)), False
            )
            - 1
        )

    def search_section(section: Column) -> Column:
        start = section["first"] + 1
        size = section["size"] + 1
        leaves = (
            F.slice(side["paragraphs"], start, size)["hash"] for side in (tree, other)
        )
        return F.coalesce(
            section["first"] + find_first_mismatch(*leaves), F.size(tree["paragraphs"])
        )

    section_index = find_first_mismatch(
        tree["sections"]["hash"], other["sections"]["hash"]
    ).cast("int")
    paragraph_no = let(F.get(tree["sections"], section_index), search_section).cast(
        "int"
    )
    return F.when(tree["root"] != other["root"], paragraph_no)


def fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key`` and ``tree`` per row, including null or duplicate keys; empty input is allowed."""
    return docs.select(docs[key], merkle_tree(docs[text]).alias("tree"))


def compare_versions(
    df: DataFrame, key: str, text: str, *version_cols: str
) -> DataFrame:
    """Return each row's ``key``, the ``fingerprint`` (root hash) of ``text`` and a struct per version.

    Each struct is named after its version column and contains that version's ``fingerprint``, its
    ``likeness`` to ``text`` and the ``first_edit``. Rows are processed independently, null texts are
    treated as empty, and other columns are ignored.
    """
    texts = df.select(
        df[key].alias("key"), F.array(*(df[c] for c in (text, *version_cols)))
    )
    # Use a generator so each tree is built once, no matter how many expressions reference it.
    trees = texts.toDF("key", "texts").select(
        "key",
        F.explode(F.array(F.transform("texts", lambda t: merkle_tree(t)))).alias(
            "trees"
        ),
    )
    base_tree = F.col("trees")[0]

    def compare_to_base(other: Column) -> Column:
        return F.struct(
            other["root"].alias("fingerprint"),
            likeness(base_tree, other).alias("likeness"),
            first_edit(base_tree, other).alias("first_edit"),
        )

    return trees.select(
        F.col("key").alias(key),
        base_tree["root"].alias("fingerprint"),
        *(
            compare_to_base(F.col("trees")[i]).alias(name)
            for i, name in enumerate(version_cols, 1)
        ),
    )


def diff_paragraphs(
    before: DataFrame, after: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the paragraphs that differ between two ``fingerprint`` results.

    Each row contains the ``key``, the ``change`` (``removed`` or ``added``) and the ``paragraph_no``
    in that version. Only documents with different roots are expanded, and within them only sections
    missing from the other version, so moved paragraphs are not reported. Rows are compared with all
    rows of the other version that have the same key, using null-safe equality.
    """

    def find_unmatched(nodes: DataFrame, label: str) -> DataFrame:
        node = F.struct("key", "hash").alias("node")
        match_flags = nodes.groupBy(node).agg(
            F.bool_or("is_new") != F.bool_and("is_new")
        )
        matched = match_flags.toDF("node", "is_matched").filter("is_matched")
        return store(
            nodes.select("*", node).join(matched, "node", "left_anti").drop("node"),
            label,
        )

    old, new = (
        trees.select(trees[key].alias("key"), F.lit(is_new).alias("is_new"), "tree")
        for trees, is_new in ((before, False), (after, True))
    )
    roots = find_unmatched(
        old.unionByName(new).withColumn("hash", F.col("tree.root")), "edited-trees"
    )
    sections = roots.select("key", "is_new", F.inline(_section_subtrees(F.col("tree"))))
    leaves = (
        find_unmatched(sections, "edited-sections")
        .select("key", "is_new", "first", F.posexplode("leaves").alias("nth", "hash"))
        .withColumn("paragraph_no", F.col("first") + F.col("nth"))
    )
    change = F.when(F.col("is_new"), "added").otherwise("removed").alias("change")
    return find_unmatched(leaves, "edited-leaves").select(
        F.col("key").alias(key), change, "paragraph_no"
    )


def _section_subtrees(tree: Column) -> Column:
    def attach_leaves(section: Column) -> Column:
        leaves = F.slice(tree["paragraphs"], section["first"] + 1, section["size"])[
            "hash"
        ]
        return section.withField("leaves", leaves)

    return F.transform(tree["sections"], attach_leaves)
