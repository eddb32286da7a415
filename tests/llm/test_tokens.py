"""Packing and the token store, compared with plain calls of the tokenizer."""

import math
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from samples import ODD_TEXTS, documents, odd_documents, prose
from turnaround.llm.packing import fullest, pack, pieces, places
from turnaround.llm.common import stored
from turnaround.llm.token_store import from_planes, read_documents, to_planes, write_store
from turnaround.llm.tokens import _Memory, encoder, tokenizer_path


def plain_ids(name, texts, end, specials=True):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = not specials
    return [[*e.ids, end] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("specials", [True, False])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_in_pieces_equals_encoding_whole_texts(name, specials):
    texts = [*ODD_TEXTS, "it's  we'LL\n\n\nI'd  ", "a  b c", "don't--stop!!  $5.00", "a\x1cb\nc\n d\t\n e&&&", "Él está aquí: ¿Qué? Straße, ÀÉÎÕÜ!! naïve;é e\u0301. dogs' \ufb01 \ufeffx"]
    texts += ["One line, 12 words.\nNext line: (it's here)\n- 3rd", "a\n\nb", "a \nb", "a\n b", "a\u00a0 b", "a\n", "\na", " a", "a <|endoftext|>  b", "[UNK] x", "x\ty"]
    got = [np.frombuffer(encoder(tokenizer_path(name), specials).encode(t), "<u4").tolist() for t in texts]
    assert got == [ids[:-1] for ids in plain_ids(name, texts, 0, specials)]


def test_memory_keeps_what_was_used_lately():
    made = []
    memory = _Memory(lambda key: made.append(key) or key.encode(), 8)
    for i in range(40):
        assert memory["often"] == b"often" and memory[str(i)] == str(i).encode()
        assert len(memory) + len(memory.before) <= 8
    assert made.count("often") == 1 and len(made) == 41


def packed(spark, docs, capacity):
    return pack(stored(pieces(docs, tokenizer_path("word_bpe_49k.json"), capacity, with_ids=True), "packing"), capacity).toPandas()


def test_packing_keeps_every_id_and_fills_sequences(spark):
    texts = [*ODD_TEXTS, *[prose(i, i % 60) for i in range(300)]]
    found = packed(spark, documents(spark, texts), 256)
    want = plain_ids("word_bpe_49k.json", texts, 0)
    for doc_id, rows in found.sort_values("piece").groupby("doc_id"):
        assert np.frombuffer(b"".join(rows["ids"]), "<u4").tolist() == want[doc_id - 1]
        assert (rows["length"][:-1] == 256).all() and rows["start"].tolist() == [256 * i for i in range(len(rows))]
        assert [zlib.crc32(b) for b in rows["ids"]] == rows["ids_crc32"].tolist()
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == (np.cumsum(rows["length"]) - rows["length"]).tolist() and rows["length"].sum() <= 256
    assert found["sequence_id"].nunique() <= math.ceil(sum(map(len, want)) / 256) + 1


def test_full_pieces_are_sequences_by_themselves(spark):
    found = packed(spark, documents(spark, [prose(i, 400) for i in range(5)] + [prose(1, 400)] * 3), 64)
    full = found[found["length"] == 64]
    assert len(full) > 50 and full["sequence_id"].is_unique and (full["offset"] == 0).all()
    assert not set(full["sequence_id"]) & set(found[found["length"] < 64]["sequence_id"])


def test_fullest_combination_equals_trying_all():
    rng = np.random.default_rng(0)
    for _ in range(200):
        room, counts = int(rng.integers(1, 40)), np.zeros(41, np.int64)
        counts[rng.integers(1, 20, 5)] = rng.integers(1, 4, 5)
        sums = {0}
        for n in np.flatnonzero(counts):
            sums = {s + n * k for s in sums for k in range(counts[n] + 1)}
        chosen = fullest(room, [int(n) for n in np.flatnonzero(counts)[::-1] if n <= room], counts)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_many_equal_lengths_take_few_steps():
    counts = np.zeros(2049, np.int64)
    counts[[2048, 1000, 1024, 24]] = 10**9
    table, sequences = places(counts)
    assert sum(map(len, table.values())) < 50 and sequences * 2048 >= int(counts @ np.arange(2049)) > (sequences - 2) * 2048


@pytest.mark.parametrize("bits", [False, True])
def test_planes_restore_ids(bits):
    for n in (0, 1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 2**32, n, np.uint64).astype("<u4").tobytes()
        assert from_planes(to_planes(ids, bits), n) == ids


@pytest.mark.parametrize("bits", [False, True])
def test_store_returns_what_was_written(spark, scratch_dir, bits):
    texts = [*ODD_TEXTS, *[prose(i, i % 50) for i in range(100)]]
    docs = documents(spark, texts).repartition(5)
    write_store(docs, f"{scratch_dir}/store", tokenizer_path("byte_bpe_50k.json"), block_ids=64, bits=bits)
    rows = read_documents(spark, f"{scratch_dir}/store", with_ids=True).orderBy("doc_id").collect()
    want = plain_ids("byte_bpe_50k.json", texts, 2)
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == want
    sizes = np.array([len(ids) for ids in want])
    assert [r["n_tokens"] for r in rows] == sizes.tolist() and [r["start"] for r in rows] == (np.cumsum(sizes) - sizes).tolist()
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)


def test_odd_and_empty_tables(spark, scratch_dir):
    docs = odd_documents(spark)
    assert set(packed(spark, docs, 2048)["doc_id"].dropna()) == set(range(len(ODD_TEXTS)))
    assert packed(spark, docs.limit(0), 2048).empty
    for name, rows in (("odd", docs), ("empty", docs.limit(0))):
        write_store(rows, f"{scratch_dir}/{name}", tokenizer_path("byte_bpe_50k.json"))
        assert read_documents(spark, f"{scratch_dir}/{name}").count() == rows.count()
