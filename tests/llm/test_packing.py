"""Packing keeps every token once, never overfills a bin, and wastes little."""

import numpy as np
import pytest

from matchflow.llm import packing


@pytest.mark.parametrize("seed", range(4))
def test_bins_hold_their_pieces_exactly(seed):
    rng = np.random.default_rng(seed)
    sizes = np.clip(np.exp(rng.normal(3 + seed, 1.5, 3000)).astype(int), 1, 8192)
    bins, offsets, lengths = packing.pack(sizes)
    for number in np.unique(bins):
        own = np.flatnonzero(bins == number)
        own = own[np.argsort(offsets[own])]
        assert (np.cumsum(sizes[own]) - sizes[own] == offsets[own]).all()
        used, length = sizes[own].sum(), lengths[own[0]]
        assert length == min(x for x in packing.LENGTHS if x >= used) and (lengths[own] == length).all()
    room = sum({b: x for b, x in zip(bins.tolist(), lengths.tolist(), strict=True)}.values())
    assert sizes.sum() / room > 0.97


def test_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    items = [(k, k % 90) for k in range(200)] + [(7, 7), (7, 7), (None, 12), (500, 20_000), (501, 8192), (502, 0)]
    rows = packing.packed(spark.createDataFrame(items, "doc_id bigint, n_tokens bigint")).collect()
    cover = {}
    for r in rows:
        cover[r.doc_id] = cover.get(r.doc_id, 0) + r.n_tokens
        assert (r.bin is None) == (r.n_tokens == 0) and (r.bin is None or r.offset + r.n_tokens <= r.length)
    wanted = {}
    for doc_id, n in items:
        wanted[doc_id] = wanted.get(doc_id, 0) + n
    assert cover == wanted and [r.start for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == 500] == [0, 8192, 16384]
    taken = sorted((r.bin, r.offset, r.n_tokens) for r in rows if r.bin is not None)
    assert all(a[0] != b[0] or a[1] + a[2] == b[1] for a, b in zip(taken, taken[1:], strict=False))
    assert packing.packed(spark.createDataFrame([], "doc_id bigint, n_tokens bigint")).count() == 0


def test_token_count(spark):
    texts = spark.createDataFrame([("Don't stop, é1!",), (None,), ("",), (" \n",)], "text string")
    assert [r.n for r in texts.select(packing.token_count(texts["text"]).alias("n")).collect()] == [7, 0, 0, 0]


def test_sequences_hold_the_documents(spark):
    texts = [(1, "  one, two\n\nthree "), (2, "\n" + "word! \u00a0é2\t" * 7000 + "\n"), (3, None), (4, ""), (5, " \n"), (1, "again"), (None, "x" * 50_000), (6, "a " * 8192), (7, "日本 語")]
    rows = packing.sequences(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    pieces = sorted((part.doc_id or 0, part.piece, part.text) for row in rows for part in row.parts)
    assert "".join(text for doc_id, _, text in pieces if doc_id == 2) == texts[1][1] and sum(doc_id == 2 for doc_id, *_ in pieces) > 3
    assert sorted(text for doc_id, _, text in pieces if doc_id != 2) == sorted(text for doc_id, text in texts if text and text.strip() and doc_id != 2)
    for row in rows:
        assert [part.offset for part in row.parts] == [sum(p.n_tokens for p in row.parts[:k]) for k in range(len(row.parts))]
        assert row.n_tokens == sum(part.n_tokens for part in row.parts) <= row.length


def least_room(sizes, lengths):
    """The least total length of bins that hold all pieces, by trying every way."""
    def place(left, rooms):
        if not left:
            return sum(min(x for x in lengths if x >= used) for used in rooms)
        ways = [place(left[1:], [*rooms[:k], used + left[0], *rooms[k + 1:]]) for k, used in enumerate(rooms) if used + left[0] <= max(lengths)]
        return min([*ways, place(left[1:], [*rooms, left[0]])])
    return place(sorted(sizes, reverse=True), [])


def test_small_cases_come_near_the_best_packing():
    rng, used, least = np.random.default_rng(3), 0, 0
    for _ in range(60):
        sizes = rng.integers(1, 17, 7)
        bins, _, lengths = packing.pack(sizes, (4, 8, 16))
        used += sum(dict(zip(bins.tolist(), lengths.tolist(), strict=True)).values())
        least += least_room(sizes.tolist(), (4, 8, 16))
    assert least <= used <= 1.1 * least
