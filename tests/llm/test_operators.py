"""Text operators against plain Python versions, round trips and held-out accuracy, with odd rows throughout."""

import base64
import gzip
import hashlib
import itertools
import math
import os
import random
import re
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import (
    archives, decontamination, exact_dedup, jobs, language_id, line_dedup, near_dedup, packing, perplexity, secret_scan, toxicity,
)
from shelfcast.llm import shared
from shelfcast.llm import words as hashes
from shelfcast.llm.shared import fresh_folder

# Names that operators also use inside; they must not get in the way.
CLASHING = ("key", "digest", "block", "gram", "score", "count", "seed", "first", "kept", "lines")
SCHEMA = "doc_id bigint, text string, lang string, source string"


def frame(spark, texts, langs=None, sources=None):
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({name: F.lit("x") for name in CLASHING})


def prose(seed, n, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.7)) % words}" for _ in range(n))


ODD = [None, "", " \n ", "one", "Two words", "é\U0001f600\x00 ß", prose(1, 3000), prose(1, 3000), "one", ""]


def test_boilerplate_lines_go_and_others_stay(spark):
    shared, near, rare = "Read more here", "  Almost everywhere ", "On few sites"
    texts, sources = [], []
    for i in range(40):
        lines = [f"own {i}", shared if i < 30 else "x", near if i < 8 else "y", rare if i < 7 else "z", ""]
        texts.append("\n".join(lines))
        sources.append(f"s{i}" if i < 30 else None)
    found = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(frame(spark, texts, sources=sources)).collect()}
    sites = defaultdict(set)
    for t, s in zip(texts, sources):
        for line in t.split("\n"):
            sites[line.strip()].add(s)
    for i, t in enumerate(texts):
        kept = [x for x in t.split("\n") if not x.strip() or len(sites[x.strip()] - {None}) < line_dedup.LEAST_SITES]
        assert found[i]["text"] == "\n".join(kept)
        assert found[i]["n_removed"] == 5 - len(kept)
    odd = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(frame(spark, ODD)).collect()}
    assert odd == dict(enumerate(ODD))


@pytest.mark.parametrize("capacity", [4096, 64])
def test_packed_pieces_hold_every_token_once(spark, capacity):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + [prose(i, i * 7) for i in range(60)] + ["İstanbul ΟΔΟΣ don't ''s a\x85b ½x <|endoftext|>, 12ab!?"]
    rows = packing.pack(frame(spark, texts), path, capacity).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r["start"])
        ids = b"".join(bytes(r["ids"]) for r in own)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert ids == b"".join(x.to_bytes(4, "little") for x in want)
        assert [r["start"] for r in own] == [sum(len(q["ids"]) // 4 for q in own[:k]) for k in range(len(own))]
        assert {r["doc_tokens"] for r in own} == {len(want)}
    padding = total = 0
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at and len(r["ids"]) > 0
            at += len(r["ids"]) // 4
        assert at <= capacity
        total, padding = total + at, padding + (0 if at & (at - 1) == 0 else capacity - at)
    assert padding <= 0.02 * total


def test_exact_copies_share_the_largest_id(spark):
    found = exact_dedup.deduplicate(frame(spark, ODD), fresh_folder(spark, "test_exact")).collect()
    groups = defaultdict(list)
    for i, t in enumerate(ODD):
        groups[t or ""].append(i)
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found} == {
        (i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_equal_digests_of_different_texts_are_no_copies(spark):
    first_letter = lambda text: F.substring(text, 1, 1)
    found = exact_dedup.deduplicate(frame(spark, ["ab", "ac", "ab", "b"]), fresh_folder(spark, "test_exact"), first_letter)
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found.collect()} == {(0, 2, 2), (2, 2, 2), (1, 1, 1), (3, 3, 1)}


def test_exact_copies_across_runs(spark):
    store = fresh_folder(spark, "test_exact")
    exact_dedup.deduplicate(frame(spark, ["a", "b"]), store).collect()
    found = exact_dedup.deduplicate(frame(spark, ["a", "b", "a"]), store).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == {(0, 2, 2), (1, 1, 1), (2, 2, 2)}


def kneser_ney(trusted, order, unknown):
    """Probability of a unit after others, as the textbook has it; texts are tuples of units."""
    counts = {order: Counter()}
    for t in trusted:
        padded = (None,) * (order - 1) + t
        counts[order].update(padded[i - order + 1 : i + 1] for i in range(order - 1, len(padded)))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    discounts, contexts = {}, {}
    for k, own in counts.items():
        t = [sum(n == j for n in own.values()) for j in range(1, 5)]
        y = t[0] / (t[0] + 2 * t[1]) if all(t) else 0
        discounts[k] = [min(max(j - (j + 1) * y * t[j] / t[j - 1], 0.1), j) for j in (1, 2, 3)] if all(t) else [0.5, 0.75, 0.9]
        contexts[k] = defaultdict(list)
        for g, n in own.items():
            contexts[k][g[:-1]].append(n)

    def chance(gram):
        k = len(gram)
        if not k:
            return unknown
        own, less = contexts[k].get(gram[:-1]), chance(gram[1:])
        if not own:
            return less
        taken = lambda n: discounts[k][min(n, 3) - 1] if n else 0
        n = counts[k][gram]
        return (n - taken(n) + sum(map(taken, own)) * less) / sum(own)

    def perplexity(text):
        padded = (None,) * (order - 1) + text
        return math.exp(-sum(math.log(chance(padded[i - order + 1 : i + 1])) for i in range(order - 1, len(padded))) / len(text))

    return perplexity


def test_perplexity_equals_the_textbook_model(spark):
    trusted = [prose(i, 200) for i in range(5)]
    texts = [t for t in ODD if t is None or "\U0001f600" not in t] + trusted + ["ZZZ!!"]
    found = perplexity.perplexities(frame(spark, texts), frame(spark, trusted), F.col("doc_id") % 3).collect()
    spelling = kneser_ney(map(tuple, trusted), 4, 2.0**-16)
    wording = kneser_ney([tuple(t.split()) for t in trusted], 3, 2.0**-21)
    assert len(found) == len(texts)
    for r in found:
        t = texts[r["doc_id"]] or ""
        assert r["perplexity"] == (pytest.approx(spelling(tuple(t))) if t else None)
        assert r["word_perplexity"] == (pytest.approx(wording(tuple(t.lower().split()))) if t.strip() else None)


def test_blocks_of_texts_are_bounded(spark, tmp_path):
    sizes = [10] * 3000 + [5000] * 40 + [0, 100_000, 3] + [300] * 200
    spark.createDataFrame([(i, "x" * n if n else None) for i, n in enumerate(sizes)], "doc_id bigint, text string").coalesce(1).write.parquet(
        str(tmp_path / "t"))
    docs = spark.read.parquet(str(tmp_path / "t")).select("*", "_metadata")
    average = sum(sizes) / len(sizes)
    found = docs.groupBy(jobs.text_block(average, 10_000).alias("block")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("size")).collect()
    assert sum(r["n"] for r in found) == len(sizes)
    assert all(r["size"] <= 40_000 or r["n"] == 1 for r in found)
    assert len(found) < 120


def test_low_quality_is_dropped_and_quality_stays(spark, sf_mid):
    found = jobs.perplexity_filter(spark, sf_mid).join(jobs.table(spark, sf_mid, "labels"), "doc_id")
    shares = {r["quality"]: r["kept"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] >= 0.98 and shares[0] <= 0.1


def test_archives_return_every_page(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 100_000, "<p>é</p>", "line\r\n\r\nend"]
    urls = ["http://a/1", None, "http://a/\r\nWARC-Type: x", "", "http://ü/", "http://b", "c"]
    pages = spark.createDataFrame(list(zip(range(7), urls, html)), "page_id bigint, url string, html string")
    pages = pages.withColumns({"digest": F.lit(1), "same": F.lit(2), "payload": F.lit(3)})
    packages = archives.write_packages(archives.with_references(pages), fresh_folder(spark, "test_archives"))
    rows = {r["page_id"]: r for r in archives.read_packages(packages).collect()}
    assert len(rows) == 7
    for i, text in enumerate(html):
        payload = (text or "").encode()
        first = next(j for j, t in enumerate(html) if (t or "") == (text or ""))
        r = rows[i]
        assert (r["payload_bytes"], r["url"]) == (len(payload), urls[i])
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if i == first else ("revisit", first))
        assert (r["payload"] if i != first else bytes(r["payload"])) == (None if i != first else payload)


def test_archives_of_other_tools(spark, tmp_path):
    def record(kind, name, payload, digest, extra=""):
        http = f"HTTP/1.0 200 OK\r\ncontent-length: {len(payload)}\r\n\r\n".encode()
        block = http + (b"" if kind == "revisit" else payload)
        return (f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Target-URI: http://a/\\{name}\r\n{extra}"
                f"WARC-Payload-Digest: {digest}\r\nContent-Type: application/http; msgtype=response\r\n"
                f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    one, two = hashlib.sha1(b"one"), hashlib.sha1(b"two")
    base32 = lambda h: base64.b32encode(h.digest()).decode()
    # The first archive is compressed and starts with a record that no index lists; the second is plain.
    info = gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\n\r\n")
    first = [gzip.compress(record("response", "a", b"one", f"sha1:{base32(one)}")),
             gzip.compress(record("response", "b", b"two", f"sha1:{base32(one)}"))]
    plain = record("response", "c", b"two", f"sha1:{two.hexdigest()}")
    again = record("revisit", "d", b"one", f"sha1:{base32(one)}", "WARC-Refers-To: <urn:uuid:a>\r\n")
    places = [("a.warc.gz", len(info), len(first[0])), ("a.warc.gz", len(info) + len(first[0]), len(first[1])),
              ("b.warc", 0, len(plain)), ("b.warc", len(plain), len(again))]
    lines = [f'com,a)/{i} 2026 {{"filename": "{f}", "offset": "{at}", "length": "{n}"}}\n' for i, (f, at, n) in enumerate(places)]
    path = tmp_path / "other.wacz"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        z.writestr("indexes/index.idx", '!meta 0 {"format": "cdxj-gzip-1.0"}\n')
        z.writestr("indexes/index.cdx.gz", gzip.compress("".join(reversed(lines)).encode()))
        z.writestr("archive/a.warc.gz", info + b"".join(first))
        z.writestr("archive/b.warc", plain + again)
    rows = archives.read_packages(spark.createDataFrame([(f"file://{path}",)], "path string")).collect()
    found = {r["record_id"][-2]: (r["record_type"], r["payload_digest"], r["payload_bytes"], r["payload"] and bytes(r["payload"]), r["intact"])
             for r in rows}
    assert found == {"a": ("response", base32(one), 3, b"one", True), "b": ("response", base32(two), 3, b"two", False),
                     "c": ("response", base32(two), 3, b"two", True), "d": ("revisit", base32(one), 3, None, None)}
    assert len(rows) == 4 and {r["page_id"] for r in rows} == {None}
    assert {r["url"] for r in rows} == {f"http://a/\\{name}" for name in "abcd"}


def test_members_of_large_zip_files(tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as z:
        with z.open("a", "w", force_zip64=True) as f:
            f.write(b"stored")
        z.writestr("b", b"packed" * 99, zipfile.ZIP_DEFLATED)
    data = bytearray(path.read_bytes())
    # Give the end record its large form, as in files of over 4 GB.
    end = data.rfind(b"PK\x05\x06")
    count, size, start = int.from_bytes(data[end + 10 : end + 12], "little"), data[end + 12 : end + 16], data[end + 16 : end + 20]
    large = b"PK\x06\x06" + (44).to_bytes(8, "little") + bytes(12) + count.to_bytes(8, "little") * 2 + size + bytes(4) + start + bytes(4)
    locator = b"PK\x06\x07" + bytes(4) + end.to_bytes(8, "little") + (1).to_bytes(4, "little")
    data[end:] = large + locator + b"PK\x05\x06" + bytes(4) + b"\xff" * 12 + bytes(2)
    path.write_bytes(data)
    with path.open("rb") as f:
        found = archives.members(f)
        assert list(found) == ["a"]
        f.seek(found["a"].start)
        assert f.read(found["a"].size) == b"stored"


def test_languages_of_held_out_documents(spark, sf_mid):
    found = jobs.document_languages(spark, sf_mid).join(jobs.documents(spark, sf_mid).select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = frame(spark, ["the cat and the dog", "der Hund und die Katze"] * 20, ["en", "de"] * 20)
    model = language_id.train(docs)
    found = {r["doc_id"]: r for r in language_id.identify(frame(spark, [None, "", "12 !", "the dog", "x" * 600_000]), model).collect()}
    assert [found[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.identify(docs.where("false"), model).count() == 0


def test_toxicity_of_held_out_documents(spark, sf_mid):
    found = jobs.toxic_documents(spark, sf_mid)
    assert found.count() == jobs.documents(spark, sf_mid).count()
    shares = found.where("held_out").join(jobs.table(spark, sf_mid, "labels"), "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    shares = dict(map(tuple, shares))
    assert shares[0] <= 0.03 and shares[1] >= 0.4


def test_toxicity_without_labels_and_with_odd_texts(spark):
    labels = spark.createDataFrame([(None, 1), (99, 0), (1, None)], "doc_id bigint, toxic int")
    docs = frame(spark, ODD)
    assert {r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()} == {0.5}


def near_groups(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {(i, len(s), group[i]) for i, s in enumerate(sets)}


def test_near_copies_as_by_comparing_all_pairs(spark, monkeypatch):
    rng, texts = random.Random(5), list(ODD)
    for seed in range(12):
        words = prose(100 + seed, 150, 5000).split()
        for _ in range(12):
            edited = list(words)
            for _ in range(rng.randrange(8)):
                edited[rng.randrange(len(edited))] = f"x{rng.random()}"
            texts.append(" ".join(edited).title() if rng.random() < 0.3 else "\t".join(edited))
    want = near_groups(texts)
    found = lambda: {tuple(r) for r in near_dedup.near_duplicates(frame(spark, texts)).collect()}
    assert found() == want
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)  # groups in many blocks
    assert found() == want


def test_near_copies_meet_across_blocks_of_equal_size(spark, monkeypatch):
    texts = []
    for seed in range(40):
        words = prose(300 + seed, 100, 5000).split()
        texts += [" ".join(words), " ".join(words[:-1] + ["other"])]
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 120)  # two blocks for each pair
    assert {tuple(r) for r in near_dedup.near_duplicates(frame(spark, texts)).collect()} == near_groups(texts)


def test_near_copies_link_a_larger_part_to_the_main_one():
    sets = [np.sort(hashes.mixed(np.arange(k, k + 100, dtype=np.uint64))) for k in (1, 6, 6, 6)]
    links = near_dedup._links_within(np.arange(4), np.array([0, 1, 1, 1]), np.array([False, True, True, True]),
                                     np.array([True, False, False, False]), sets)
    assert links == [(1, 0)]


def test_secrets_as_by_plain_search(spark):
    # Invented strings that look like credentials.
    texts = ODD + ["password = 'abcdefgh1234' Token:short secret=abcdef.ghijkl_123 apiKey: zzzzzzzzzzzzzz",
                   "é\U0001f600 AKIA" + "A1" * 10 + " AKIAshort " + "0123456789abcdef" * 2 + " deadbeef", "api_key=" + "deadbeef" * 4]
    found = secret_scan.scan(frame(spark, texts), fresh_folder(spark, "test_secrets")).collect()
    for r in found:
        want = []
        for rank, rule in enumerate(secret_scan.RULES):
            for m in re.finditer(rule.pattern, texts[r["doc_id"]] or ""):
                if len(m[rule.group]) >= rule.least:
                    want.append((m.start(), rank, m.end(), rule.kind))
        assert [tuple(s) for s in r["spans"]] == sorted(want)
    assert len(found) == len(texts)


def test_leaks_survive_replaced_words(spark):
    items = [prose(900 + i, 30, 9000) for i in range(6)] + ["too short", None, "alpha beta gamma delta epsilon zeta eta theta"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").withColumn("seed", F.lit(0))
    texts, want = list(ODD), set()
    for i in range(6):
        words = items[i].split()
        for k in (4, 11, 19, 26)[: i % 5]:
            words[k] = "replaced"
        texts.append(f"{prose(i, 100)} {' '.join(words).upper()} {prose(i + 50, 100)}")
        want.add((len(texts) - 1, i))
    texts += [items[8], "and too short it is", " ".join(items[0].split()[:6])]
    want.add((len(texts) - 3, 8))
    found = decontamination.leaks(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    first = next(r for r in found if r["item_id"] == 0)
    assert (first["doc_start"], first["item_start"], first["n_words"], first["n_equal"]) == (100, 0, 30, 30)


def test_leaks_survive_every_placement_of_replaced_words(spark):
    items = [" ".join(f"i{n}w{k}" for k in range(n)) for n in (7, 8, 11, 12, 13)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    texts, want = [items[0]], set()
    for i, item in enumerate(items[1:], 1):
        n = len(item.split())
        for places in itertools.combinations(range(n), n // 4):
            want.add((len(texts), i))
            texts.append(f"before it {' '.join('new' if k in places else w for k, w in enumerate(item.split()))} and after")
    found = decontamination.leaks(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want


def test_texts_without_any_leak_give_no_rows(spark):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta eta theta iota")], "item_id bigint, text string")
    assert decontamination.leaks(frame(spark, ["some short text", "another one", *ODD]), benchmark).isEmpty()


def test_empty_tables_give_no_rows(spark):
    docs = frame(spark, ODD).where("false")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    packages = archives.write_packages(archives.with_references(pages), fresh_folder(spark, "test_archives"))
    for found in (line_dedup.remove_boilerplate(docs), packing.pack(docs, path), near_dedup.near_duplicates(docs),
                  exact_dedup.deduplicate(docs, fresh_folder(spark, "test_exact")), archives.read_packages(packages),
                  secret_scan.scan(docs, fresh_folder(spark, "test_secrets")), decontamination.leaks(docs, benchmark),
                  toxicity.score(docs, toxicity.train(docs, labels)), perplexity.quality(docs, labels, F.col("doc_id"))):
        assert found.count() == 0


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_labels_reach_rows_by_bitmaps_and_by_joins(spark, limit):
    rows = spark.createDataFrame([(i, str(i)) for i in (0, 1, 7, 7, 32768, 1 << 40, -5, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(0, 1), (7, 0), (32768, 1), (1 << 40, 0), (-5, 1), (99, 1)], "doc_id bigint, toxic int")
    found = shared.rows_with_labels(rows, labels, "toxic", limit=limit).select("doc_id", "text", "toxic").collect()
    assert sorted(map(tuple, found)) == [(-5, "-5", 1), (0, "0", 1), (7, "7", 0), (7, "7", 0), (32768, "32768", 1), (1 << 40, str(1 << 40), 0)]


def test_a_text_of_many_secrets_is_scanned_in_linear_time(spark):
    # Made-up credentials.
    text = " ".join(f"é token={i:016d} {'ab12' * 5}" for i in range(20_000))
    found = secret_scan.scan(frame(spark, [text, "nothing"]), fresh_folder(spark, "test_secrets")).orderBy("doc_id").collect()
    spans = [(m.start(), m.end()) for m in re.finditer(r"token=\d+|(?<![0-9a-f])[0-9a-f]{16,}", text)]
    assert {(s["start"], s["stop"]) for s in found[0]["spans"]} >= set(spans) and found[1]["spans"] == []


def test_a_second_scan_adds_new_documents_and_new_rules_only(spark, monkeypatch):
    # Made-up credentials.
    ledger, rule = fresh_folder(spark, "test_secrets"), secret_scan.Rule("pin", r"pin=(\d+)", 1, 4)
    texts = ["token=abcdefghijkl0 pin=1234", "nothing", None, "pin=12"]
    scanned, find = [], secret_scan.find_spans

    def watched(blobs, rules):
        scanned.append((blobs.count(), [r.kind for _, r in rules]))
        return find(blobs, rules)

    monkeypatch.setattr(secret_scan, "find_spans", watched)
    kinds = lambda found: {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found.collect()}
    assert kinds(secret_scan.scan(frame(spark, texts[:3]), ledger)) == {0: ["assign"], 1: [], 2: []}
    assert kinds(secret_scan.scan(frame(spark, texts), ledger)) == {0: ["assign"], 1: [], 2: [], 3: []}
    assert kinds(secret_scan.scan(frame(spark, texts), ledger, (*secret_scan.RULES, rule))) == {0: ["assign", "pin"], 1: [], 2: [], 3: []}
    assert scanned == [(3, ["assign", "access", "hex"]), (1, ["assign", "access", "hex"]), (4, ["pin"])]


def test_languages_of_an_empty_table_and_without_labels(spark):
    docs = frame(spark, ["some text", None]).withColumn("lang", F.lit(None).cast("string"))
    model = language_id.train(docs)
    assert [(r["lang_pred"], r["score"]) for r in language_id.identify(docs, model).collect()] == [("und", 0.0)] * 2
    assert language_id.identify(docs.limit(0), language_id.train(docs.limit(0))).count() == 0
