"""The jobs over whole tables with nulls and repeated rows, against plain Python versions of their columns."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import jobs


@pytest.fixture(scope="module")
def texts(odd_dir):
    """Text, or none, of every document by its id."""
    rows = pq.read_table(f"{odd_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    found = {r["doc_id"]: r["text"] for r in rows}
    assert len(found) == len(rows)
    return found


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_packed_sequences(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, odd_dir).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids)) and r["length"] > 0
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096


def test_exact_duplicates(spark, odd_dir, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    found = by_id(jobs.exact_duplicates(spark, odd_dir))
    assert found.keys() == texts.keys()
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(ids), len(ids), i == max(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicate_documents(spark, odd_dir, texts):
    sets, holders = {}, defaultdict(list)
    for doc_id, text in texts.items():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    smallest = {i: i for i in texts}

    def root(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for i, own in sets.items():
        for j, both in Counter(j for shingle in own for j in holders[shingle] if j < i).items():
            if 100 * both >= 75 * (len(own) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                smallest[b] = a
    found = by_id(jobs.near_duplicate_documents(spark, odd_dir))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in texts}


def test_secret_findings(spark, odd_dir, texts):
    rules = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    found = by_id(jobs.secret_findings(spark, odd_dir))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = sorted((m.start(), rank, kind, m.end()) for rank, (kind, (pattern, group, least)) in enumerate(rules.items())
                       for m in re.compile(pattern, re.ASCII).finditer(text or "") if len(m[group]) >= least)
        joined, r = ",".join(f"{kind}:{start}:{stop}" for start, _, kind, stop in spans), found[doc_id]
        assert (r["spans"], r["base_sha256"]) == (joined, hashlib.sha256(joined.encode()).hexdigest())
        assert [r[f"n_{kind}"] for kind in rules] == [sum(s[2] == kind for s in spans) for kind in rules]


def test_page_archives(spark, odd_dir):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in
             pq.read_table(f"{odd_dir}/pages.parquet", columns=["page_id", "html"]).to_pylist()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    found = by_id(jobs.page_archives(spark, odd_dir), "page_id")
    assert found.keys() == pages.keys()
    for i, payload in pages.items():
        r, other = found[i], first[payload] if first[payload] != i else None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == ("response" if other is None else "revisit", other)


def test_boilerplate_lines(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/documents.parquet", columns=["doc_id", "source", "text"]).to_pylist()
    sites = defaultdict(set)
    for r in rows:
        for line in (r["text"] or "").split("\n"):
            sites[line.strip(" \t\n\x0b\f\r")].add(r["source"])
    found = by_id(jobs.boilerplate_lines(spark, odd_dir))
    assert len(found) == len(rows)
    for r in rows:
        lines = r["text"].split("\n") if r["text"] is not None else []
        kept = [x for x in lines if not x.strip(" \t\n\x0b\f\r") or len(sites[x.strip(" \t\n\x0b\f\r")] - {None}) < 8]
        own = found[r["doc_id"]]
        assert own["text"] == (None if r["text"] is None else "\n".join(kept))
        assert (own["n_lines"], own["n_removed"]) == (len(lines), len(lines) - len(kept))
