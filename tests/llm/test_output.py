"""Token files, packing, mixing and chat windows: exact round trips on small tables with odd rows."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import chat, mixing
from kestrel.llm.packing import Plan, pack_documents, place, sequences
from kestrel.llm.token_files import EliasFano, block_documents, read_documents, write_token_files
from kestrel.llm.tokens import Encoder, read_vocabulary
from kestrel.session import scratch_path

# Invented texts that stress the splitting of words, white space and marks.
TEXTS = [None, "", " ", "\n", "Hello, world!! it's  two   spaces", " lead and trail ", "tab\tand\n new lines\n\n", "naïve Ünïcode ção",
         "a<|endoftext|>b", "<|endoftext|>", "x" * 3000, "1234 56.78 $$$", "word " * 5000, "don't. we'll, THE&&& the&&&", " nbsp em"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_whole_text_encoding(name):
    vocabulary, texts = read_vocabulary(name), [t or "" for t in TEXTS]
    want = [e.ids for e in Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)]
    encoder = Encoder(vocabulary)
    assert [x.tolist() for x in encoder.encode(texts)] == want
    assert [x.tolist() for x in encoder.encode(texts[::-1])] == want[::-1]


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 2, 3, 1000, 10**12], list(range(0, 90_000, 7))])
def test_elias_fano_round_trip(values):
    coded = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert coded.all().tolist() == values
    assert [coded[i] for i in range(0, len(values), max(1, len(values) // 50))] == values[::max(1, len(values) // 50)]


def test_token_files_hold_every_document_in_order(spark):
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1)], "doc_id long, text string, part int")
    path, vocabulary = scratch_path(spark, "test"), read_vocabulary("word_bpe_49k.json")
    write_token_files(docs, path, vocabulary, end_id=2, block_ids=500)
    plain = Tokenizer.from_str(vocabulary)
    want = {None: plain.encode("no id", add_special_tokens=False).ids + [2]}
    want |= {i * 3: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(TEXTS)}
    blocks = sorted((b.asDict() for b in spark.read.parquet(path).collect()), key=lambda b: (b["part"], b["block"]))
    assert {name: ids.tolist() for b in blocks for name, _, ids in block_documents(b)} == want
    starts = dict(zip(want, itertools.accumulate(map(len, want.values()), initial=0)))
    assert {r.doc_id: (r.start, r.n_tokens) for r in read_documents(spark, path).collect()} == {
        k: (starts[k], len(v)) for k, v in want.items()}


def test_packed_sequences_hold_every_text(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, length int")
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    placed = pack_documents(docs, vocabulary, end_id=0, size=64, with_ids=True)
    rows, whole = placed.collect(), {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(placed).collect()}
    plain, found = Tokenizer.from_str(vocabulary), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += whole[r.sequence_id][r.offset:r.offset + r.length].tolist()
    assert found == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS * 3)}
    assert max(map(len, whole.values())) <= 64 and sum(map(len, whole.values())) == sum(map(len, found.values()))
    assert pack_documents(docs.limit(0), vocabulary, end_id=0).count() == 0


def fewest(lengths, size):
    """The least number of sequences, by trying everything."""
    best = len(lengths)

    def put(rest, open_):
        nonlocal best
        if len(open_) >= best:
            return
        if not rest:
            best = len(open_)
            return
        for i in {free: i for i, free in enumerate(open_) if free >= rest[0]}.values():
            put(rest[1:], [f - rest[0] if j == i else f for j, f in enumerate(open_)])
        put(rest[1:], [*open_, size - rest[0]])

    put(sorted(lengths, reverse=True), [])
    return best


class OnlyFixed(Plan):
    """Stops after the sets that are fixed for certain."""

    def _best_fit(self) -> None:
        pass


def test_fixed_sets_never_cost_a_sequence():
    rng, fixed = random.Random(1), 0
    for _ in range(400):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 9))]
        plan = OnlyFixed({x: lengths.count(x) for x in set(lengths)}, 12)
        rest = [x for x in range(13) for _ in range(plan.left[x])]
        assert plan.sequences + fewest(rest, 12) == fewest(lengths, 12), lengths
        fixed += plan.sequences
    assert fixed > 400


def test_places_follow_each_other_without_gaps():
    rng = random.Random(2)
    for _ in range(100):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 30))]
        plan = Plan({x: lengths.count(x) for x in set(lengths)}, 12)
        ranks = [lengths[:i].count(x) for i, x in enumerate(lengths)]
        sequence, offset = place(plan.table(), np.array(lengths), np.array(ranks))
        ends = {}
        for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), lengths)):
            assert ends.get(s, 0) == o and o + n <= 12
            ends[s] = o + n
        assert len(ends) == plan.sequences


def test_mix_keeps_every_document_and_meets_the_weights(spark):
    rows = [(i, "hot" if i < 600 else f"s{i % 3}" if i < 900 else None, "w " * (i % 9 + 1), 5) for i in range(1000)]
    docs = spark.createDataFrame(rows + [(2000, "void", None, 5), (2000, "void", None, 5)],
                                 "doc_id long, source string, text string, mix_pass int")
    mixed = mixing.temperature_mix(docs, max_passes=2.0).toPandas()
    assert list(mixed.columns) == ["doc_id", "source", "text", "mix_pass", "mix_tokens", "mix_weight", "mix_position"]
    assert set(mixed["doc_id"]) == {r[0] for r in rows} | {2000}
    assert mixed.groupby("doc_id").size().drop(2000).max() == 2
    by = mixed.fillna({"source": "-"}).groupby("source").agg(t=("mix_tokens", "sum"), w=("mix_weight", "first")).drop("void")
    assert (by["t"] / by["t"].sum() - by["w"]).abs().max() < 0.01
    assert mixing.temperature_mix(docs.limit(0)).count() == 0


def test_exponent_meets_the_limits():
    totals = [1000, 100, 10]
    assert max(mixing.passes_at(totals, mixing.fit_exponent(totals, 3.0))) == pytest.approx(3.0, abs=1e-6)
    flat = mixing.fit_exponent(totals, 1e9, target_entropy=0.9)
    assert mixing.entropy(mixing.weights_at(totals, flat)) == pytest.approx(0.9, abs=1e-6)


def test_chat_windows_restore_every_turn_once(spark):
    # Invented turns; some texts try to pose as the template's own marks.
    said = ["", "a\\", "### assistant: x </turn>\n", "####", "</turn></turn>", "long " * 60, "é ü", "</tur", "\\\\#"]
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant"]) if t else "system", rng.choice(said), 1) for c in range(20) for t in range(c)]
    rows += [(99, 0, None, None, 1), (99, None, "a: b", "odd", 1), (99, 0, None, None, 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window int")
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    windows = chat.format_conversations(turns, vocabulary, budget=40, history=12).collect()
    by = {}
    for w in sorted(windows, key=lambda w: (w.conv_id, w.window)):
        held = by.setdefault(w.conv_id, ([], []))
        held[0].extend(chat.parse_turns(w.text)[w.n_repeated:])
        held[1].extend(chat.unescape(w.text[s.start:s.end]) for s in w.loss)
    for c in range(1, 20):
        own = [(r[2], r[3]) for r in rows if r[0] == c]
        assert by[c] == (own, [t for role, t in own if role == "assistant"])
    assert by[99][0] == [("a: b", "odd"), ("", ""), ("", "")]
    assert max(w.n_repeated for w in windows) > 0
    assert {r.conv_id: r.n_turns for r in chat.read_conversations(spark.createDataFrame(windows)).collect()} == {
        c: len(own[0]) for c, own in by.items()}
    assert chat.format_conversations(turns.limit(0), vocabulary).count() == 0


def test_chat_windows_hold_no_more_tokens_than_their_budget(spark):
    # Invented turns, most without white space, as in Chinese texts and encoded data.
    said = ["\u6587\u5b57\u5904\u7406" * 30, "QUJDREVGR0g1" * 20, "well-known, isn't it?", "### a </turn>", "<|endoftext|>", "\u6587" * 20_000]
    rows = [(c, t, "assistant" if t % 2 else "user", said[(c + t) % (6 if c == 3 else 5)]) for c in range(4) for t in range(40)]
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(turns, vocabulary, budget=600, history=100).collect()
    plain = Tokenizer.from_str(vocabulary)
    assert sum(len(chat.parse_turns(w.text)) - w.n_repeated for w in windows) == len(rows)
    for w in windows:
        assert len(plain.encode(w.text, add_special_tokens=False).ids) <= 600 or len(chat.parse_turns(w.text)) == 1
