"""The hash tree against a plain one, on rows made up for the test."""

import hashlib

from pyspark.sql import functions as F

from tripgrid.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, size int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def rows_of(sizes):
    rows, doc_id = [], 100
    for source, n in sizes.items():
        for i in range(n):
            doc_id -= 1
            rows.append((doc_id, source, None if i % 3 else "en", i, ["é\n\n x", "", None, "b\n"][i % 4], "clash", 7))
    return rows


def leaves_of(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    return merkle.place_leaves(frame.withColumn("leaf", merkle.leaf_digest(*map(F.col, merkle.FIELDS))))


def test_every_row_of_trees_of_all_sizes_leads_to_the_plain_root(spark):
    # One source needs two levels of subtrees; "ä" sorts behind "z" by its bytes.
    rows = rows_of({"z": 2000, None: 5, "a": 1, "ä": 28, "": 3})
    rows += rows[2001:2003] * 2  # repeated rows
    leaves = leaves_of(spark, rows)
    manifest = merkle.build_manifest(leaves)
    own = {source: [plain_leaf(r) for r in sorted((r for r in rows if r[1] == source), key=lambda r: (r[0], plain_leaf(r)))] for source in (None, "", "a", "z", "ä")}
    assert manifest.root.hex() == plain_root([plain_root(nodes) for nodes in own.values()])
    checked = merkle.verify(leaves, manifest).collect()
    assert len(checked) == len(rows) and all(r.verified for r in checked)
    assert all(r.subroot.hex() == plain_root(own[r.source]) for r in checked)


def test_a_changed_row_fails_and_others_still_pass(spark):
    leaves = leaves_of(spark, rows_of({"a": 30, "b": 1}))
    received = F.when(F.col("n_chars") == 4, F.unhex(F.sha2(F.lit("changed"), 256))).otherwise(F.col("leaf"))
    checked = merkle.verify(leaves.withColumn("received", received), merkle.build_manifest(leaves), "received").collect()
    assert {r.n_chars for r in checked if not r.verified} == {4}


def test_an_empty_table_has_no_root(spark):
    leaves = leaves_of(spark, [])
    manifest = merkle.build_manifest(leaves)
    assert manifest.root is None and merkle.verify(leaves, manifest).collect() == []


def test_subtrees_are_stored_together():
    levels = merkle.addresses(7)
    assert sorted(place for level in levels for place in level) == list(range(merkle.nodes_in(7)))
    # The lower four levels below one node of the fourth level are neighbours.
    below = [levels[3][5], *levels[4][15:18], *levels[5][45:54], *levels[6][135:162]]
    assert max(below) - min(below) + 1 == len(below) == merkle.nodes_in(4)
