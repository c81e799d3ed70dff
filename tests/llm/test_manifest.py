"""The document manifest against a plain version that builds the trees in memory."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs, manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    parts = [None if row[c] is None else str(row[c]) for c in manifest.FIELDS]
    return digest("".join("-" if p is None else f"{len(p.encode())}:{p}" for p in parts))


def tree(nodes):
    """The root, and for every leaf its siblings from the lowest level up as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
        nodes = [digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], paths


def plain(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {}
    for s in sources:
        own = sorted(by_source[s], key=lambda r: (r["doc_id"], leaf(r)))
        subtrees[s] = own, *tree([leaf(r) for r in own])
    root, upper = tree([subtrees[s][1] for s in sources])
    found = []
    for s, above in zip(sources, upper):
        own, subroot, paths = subtrees[s]
        for row, path in zip(own, paths):
            node = leaf(row)
            text = row["text"]
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and text is not None:
                node = leaf({**row, "text": "".join(c.lower() if "A" <= c <= "Z" else c for c in text)})
            for before, after in path + above:
                node = digest(before + node + after)
            proof = digest("".join(b + a for b, a in path + above))
            found.append((row["doc_id"], leaf(row), subroot, root, proof, node, node == root))
    return sorted(found)


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [3] * 20, [300, 1, 16, 257, 2]])
def test_manifest_of_trees_of_many_sizes(spark, monkeypatch, sizes):
    rows, n = [], 0
    for i, size in enumerate(sizes):
        for _ in range(size):
            text = [None, "", "Ä B c", f"Text {n}", "all lower"][n % 5]
            rows.append((n * 7 % 1009, text, None if n % 3 else "en", None if i == 1 else f"é{i}" if i % 2 else f"S{i}", n if n % 4 else None))
            n += 1
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame(rows, schema).repartition(5).withColumns({c: F.lit("x") for c in ("node", "tree", "size", "place", "run")})
    monkeypatch.setattr(jobs, "documents", lambda spark, root: docs)
    got = jobs.document_manifest(spark, "")
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == plain([r.asDict() for r in docs.select(*manifest.FIELDS).collect()])


def test_manifest_of_dirty_documents(spark, odd_dir):
    got = sorted(map(tuple, jobs.document_manifest(spark, odd_dir).collect()))
    assert got == plain([r.asDict() for r in jobs.documents(spark, odd_dir).select(*manifest.FIELDS).collect()])


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1)] * 40, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    found = manifest.manifest(docs)
    assert found.count() == 40 and found.where("folded_root = root").count() == 40
    assert manifest.manifest(docs.limit(0)).count() == 0
