"""Operators that relate rows to each other: near duplicates, archives, packing and mixing."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netpulse.llm import graph, mixing, packing, simhash, warc
from netpulse.llm.byte_bpe import ByteBpe

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits: dict[int, int], distance: int) -> dict[int, int]:
    label = {k: k for k in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_all_pairs_search(docs, texts, no_docs):
    bits = {k: plain_fingerprint(t) for k, t in texts.items()}
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: r["bits"] % 2**64 for k, r in found.items()} == bits
    assert {k: r["component_id"] for k, r in found.items()} == plain_components(bits, 4)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_near_pairs_are_complete(spark):
    rnd = random.Random(3)
    seeds = [rnd.getrandbits(64) for _ in range(40)]
    flip = lambda x: x ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 6)))
    values = list({flip(s) for s in seeds for _ in range(6)})
    nodes = spark.createDataFrame([(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)], "node long, bits long")
    expected = {
        (i, j) for j, y in enumerate(values) for i, x in enumerate(values[:j]) if (x ^ y).bit_count() <= 4
    }
    pairs = [tuple(r) for r in simhash.near_pairs(nodes).collect()]
    assert set(pairs) == expected and len(pairs) == len(expected)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)] + [(3, 230)]
    links = spark.createDataFrame([*chain, *star, (500, 500)], "a long, b long")
    found = dict(graph.components(spark, links).collect())
    assert found == dict.fromkeys(range(100, 161), 100) | dict.fromkeys([3, 7, *range(200, 260)], 3)


def test_archives_hold_every_page(spark):
    # Made-up pages: equal payloads, one that looks like an archive record, and one whose address breaks a line.
    same, record = "same page " * 200, "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    payloads = [same, same, "short", "short", None, "", record * 3, "é" * 600, "é" * 600, same]
    rows = [(i, None if i == 3 else f"http://x/{i}\r\nWARC-Type: no", p) for i, p in enumerate(payloads)]
    folder = f"{graph.run_dir(spark, 'test-archives')}/pages"
    warc.write_archives(spark.createDataFrame(rows, "id long, url string, payload string").repartition(3), folder)
    found = {int(re.search(r"\d+", r["record_id"])[0]): r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(rows)
    refers = {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"}
    assert refers == {0: "<urn:page:9>", 1: "<urn:page:9>", 7: "<urn:page:8>"}
    for i, payload in enumerate(payloads):
        content = (payload or "").encode()
        assert found[i]["payload_bytes"] == len(content)
        assert found[i]["payload"] == (None if i in refers else content)
    assert found[0]["payload_digest"] == found[9]["payload_digest"]


def test_packed_pieces_cover_every_document(docs, texts, no_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, TOKENIZER).collect():
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == ids.keys()
    for key, own in pieces.items():
        at = 0
        for start, length, crc in sorted(own):
            assert start == at and length > 0
            at += length
            assert crc == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[key][start:at]))
        assert at == len(ids[key])
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert packing.pack_documents(no_docs, TOKENIZER).count() == 0


def test_window_filling_equals_exhaustive_search():
    rnd = random.Random(5)
    for _ in range(300):
        counts = [0, *rnd.choices([0, 0, 1, 2, 7], k=20)]
        target = rnd.randint(0, 20)
        sums = {0}
        for length, count in enumerate(counts):
            for _ in range(count):
                sums |= {s + length for s in sums if s + length <= target}
        used = packing.fill_window(counts, target)
        assert sum(n * c for n, c in used.items()) == max(sums)
        assert all(c <= counts[n] for n, c in used.items())


def test_one_common_length_leaves_no_padding():
    counts = [0] * packing.CAPACITY
    counts[1500] = 1000
    plan = packing.Plan(counts)
    filled = Counter()
    for rank in range(1000):
        for length, sequence, _ in plan.place(1500, rank):
            filled[sequence] += length
    assert sum(filled.values()) == 1_500_000
    assert all(n & (n - 1) == 0 for n in filled.values())


def test_mixture_stays_within_a_block_of_the_weights(spark, docs, texts, no_docs):
    sizes, shares = {"a": 300, "b": 500, "c": 900, "d": 40}, {"a": 3, "b": 5, "c": 11, "d": 1}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, source string")
    found = mixing.mix_order(table, shares, shares=20, block_rows=1).orderBy("position").collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(rows)))
    assert [r["position"] for r in found] == list(range(len(rows)))
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in found)
    seen = Counter()
    for at, r in enumerate(found[:800], 1):  # The first source runs out after 40 frames of 20.
        seen[r["source"]] += 1
        assert all(abs(seen[s] - at * share / 20) < 1 for s, share in shares.items())
    own = mixing.mix_order(docs).collect()
    assert sorted(r["doc_id"] for r in own) == sorted(texts)
    assert len({r["position"] for r in own}) == len(texts)
    assert mixing.mix_order(no_docs).count() == 0


def test_mixed_documents_keep_their_rows(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.schema == docs.schema
    assert mixed.exceptAll(docs).count() == 0 and docs.exceptAll(mixed).count() == 0
    order = {r["doc_id"]: r["position"] for r in mixing.mix_order(docs).collect()}
    positions = [order[r["doc_id"]] for r in mixed.collect()]
    assert positions == sorted(positions)


def test_lookup_join_keeps_unmatched_rows(spark):
    rows = spark.range(1000).withColumn("k", F.expr("if(id % 3 = 0, 0, id)"))
    table = rows.groupBy("k").count().where("k % 2 = 0")
    assert graph.lookup_join(rows, table, ["k"], "id").where("count is null").count() == rows.where("k % 2 = 1").count()


@pytest.mark.parametrize("text", ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000])
def test_long_white_space_is_encoded_like_any_text(text):
    file = Path(TOKENIZER).read_text()
    expected = Tokenizer.from_str(file).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ByteBpe(file).encode(text), "<u4").tolist() == expected
