"""Byte-level BPE and token alignment against the tokenizer libraries and plain versions."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from celltraffic.llm import byte_bpe
from celltraffic.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, RankQueue, decode_ids, encode_texts, read_ranks
from celltraffic.llm.queries import tokenizer_file
from celltraffic.llm.token_alignment import align_tokens, with_link_counts

SCHEMA = "doc_id long, text string, ids string, block string, links string, _id long"
TEXTS = {
    1: None, 2: "", 3: " ", 4: "\n\n  \t", 5: "It's the river's bank, isn't it?  Yes.\n", 6: "don't  stop",
    7: "a" * 30_001, 8: "ab" * 5_000 + "!" * 777 + " " * 999, 9: "Größe über Äcker, 日本語のテキスト, Привет мир", 10: "👩‍👩‍👧 naïve café  x\x85y",
    11: "<|endoftext|> and <s> and <0x0A> stay text", 12: "a ▁ sign", 13: "ﬁne ligature ①", 14: "the river the river THE River",
    15: "\x00\x01 control", 16: "１２３ 456 ½", 17: "é and é",
}


def frame(spark, texts: dict):
    rows = [*texts.items(), (14, texts[14]), (None, "no id")]
    return spark.createDataFrame([(i, t, "x", "y", "z", 1) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts() -> dict:
    r = random.Random(3)
    letters = "abcdefghij étüñ .,!?\n 0123456789ΑβЖ漢字🙂'"
    return TEXTS | {i: "".join(r.choices(letters, k=r.randint(1, 300))) for i in range(100, 160)}


def test_queue_takes_all_of_the_lowest_rank_from_left_to_right():
    r, queue, held = random.Random(1), RankQueue(), defaultdict(list)
    for n in range(3000):
        if held and r.random() < 0.4:
            assert queue.pop() == (lowest := min(held), sorted(held.pop(lowest)))
        else:
            rank = r.choice([3, 255, 256, 70_000, r.randrange(100_000)])
            held[rank].append(position := r.randrange(10**6))
            queue.push(rank, [position])
        assert bool(queue) == bool(held)


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts, monkeypatch):
    import tiktoken
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    found = decode_ids(encode_texts(frame(spark, texts), path), path).collect()
    assert Counter(r.doc_id for r in found) == Counter([*texts, 14, None])
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), row.doc_id
        assert row.decoded == text.encode()

    # Long texts are split bit by bit, and remembered pieces are forgotten, without a change.
    monkeypatch.setattr(byte_bpe, "_PIECES_AT_ONCE", 5)
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 3)
    bpe = ByteBpe(read_ranks(path))
    assert all(np.frombuffer(bpe.encode([t])[0], "<u4").tolist() == library.encode_ordinary(t) for t in texts.values() if t)


def test_a_merge_may_open_one_of_lower_rank():
    """A made-up vocabulary in which a longer token ranks before its parts, so buckets are left half emptied."""
    tokens = [bytes([b]) for b in range(256)] + [b"cd", b"abcd", b"ab", b"abab"]
    bpe = ByteBpe({token: rank for rank, token in enumerate(tokens)})

    def plain(piece: bytes) -> list[int]:
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((bpe.ranks.get(parts[i] + parts[i + 1], 10**9), i) for i in range(len(parts) - 1))
            if rank == 10**9:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [bpe.ranks[part] for part in parts]
    r = random.Random(4)
    pieces = ["".join(r.choices(["a", "b", "ab", "cd", "d"], k=r.randint(1, 12))).encode() for _ in range(500)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe.merge(pieces)] == list(map(plain, pieces))


def test_empty_tables(spark):
    none = frame(spark, TEXTS).limit(0)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    assert decode_ids(encode_texts(none, ranks), ranks).collect() == []
    aligned = align_tokens(none, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert with_link_counts(aligned).collect() == []


def plain_alignment(texts: dict[int, str]) -> dict:
    """Every pair of tokens compared, byte range by byte range."""
    import sentencepiece
    from tokenizers import Tokenizer
    a_tokens = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_tokens.encode_special_tokens = True
    a_bytes = {rank: token for token, rank in read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")).items()}
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))

    def ranges(parts: list[bytes]) -> list[tuple[int, int]]:
        ends = np.cumsum([len(p) for p in parts]).tolist()
        return list(zip([0, *ends], ends))

    found, holders = {}, defaultdict(set)
    for i, text in texts.items():
        a = a_tokens.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tokens.encode(text or "")
        pieces = [b_tokens.id_to_piece(x) for x in b]
        parts_a = [a_bytes[x] for x in a]
        parts_b = [bytes.fromhex(p[3:5]) if b_tokens.is_byte(x) else p.replace("▁", " ").encode() for x, p in zip(b, pieces)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            found[i] = (0, 0, 0, "", [])
            continue
        at_a, at_b = ranges(parts_a), ranges(parts_b)
        links = [(x, y) for x, (s, e) in zip(a, at_a) for y, (s2, e2) in zip(b, at_b) if s < e2 and s2 < e]
        ends = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = ["|".join(",".join(str(x) for x, (s, e) in zip(ids, at) if lo <= s and e <= hi) for ids, at in ((a, at_a), (b, at_b)))
                  for lo, hi in zip([0, *ends], ends)]
        found[i] = (len(a), len(b), len(groups), ";".join(groups), links)
        for link in links:
            holders[link].add(i)
    most = Counter()
    for (x, _), docs in holders.items():
        most[x] = max(most[x], len(docs))
    return {i: (*rest, len(links), sum(len(holders[x]) == most[x[0]] for x in links), sum(len(holders[x]) for x in links))
            for i, (*rest, links) in found.items()}


def test_alignment_equals_all_pairs(spark, texts):
    texts = {i: t for i, t in texts.items() if not t or len(t) < 2000} | {200: "x-" * 1500 + " end"}
    rows = spark.createDataFrame([(i, t, "x", "y", "z", 1) for i, t in texts.items()], SCHEMA).repartition(3)
    aligned = align_tokens(rows, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in with_link_counts(aligned).collect()}
    expected = plain_alignment(texts)
    assert found == expected
    assert sum(not n_a for n_a, *_ in expected.values()) >= 3 and os.environ["TOKENIZER_DIR"]
