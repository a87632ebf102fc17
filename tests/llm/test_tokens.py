import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from shipstats.llm import bpe, packing, sharding
from shipstats.llm.pretokens import PATTERN, load_ranks, split
from tests.llm.rows import TEXTS, documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=load_ranks(RANKS), special_tokens={})


def test_words_are_those_of_the_pattern():
    rng = random.Random(5)
    parts = ["'", "'s", "'re", "'l", "l", "a", "B", " ", "  ", "\n", "\t", "é", "1", "²", "!", "''", " ", "　", "中", "\U0001F600", "\x85", "\x1c", "'d", "t"]
    for _ in range(4000):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(4)]
        expected = [[w.encode() for w in regex.findall(PATTERN, t)] for t in texts]
        assert split(texts) == (sum(expected, []), [len(w) for w in expected]), texts


@pytest.mark.parametrize("block_bytes", [1, 1 << 24])
def test_encoding_matches_the_library_and_decodes_to_the_text(spark, encoding, block_bytes):
    rows = bpe.decode(bpe.encode(documents(spark), RANKS, block_bytes), RANKS).collect()
    expected = Counter((i, tuple(encoding.encode_ordinary(t or "")), (t or "").encode()) for i, t in TEXTS)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in rows) == expected
    assert all(r.n_tokens == len(r.ids) // 4 for r in rows)
    assert bpe.encode(documents(spark, []), RANKS).count() == 0


def test_pieces_and_packing(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.token_pieces(documents(spark), RANKS)
    ids = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id or 0, r.piece)):
        part = np.frombuffer(r.ids, "<u4").tolist()
        assert len(part) == r.length and (r.piece == 0 or r.length == 2048)
        if r.doc_id not in (12, 13, None):
            assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += part
    for doc_id, text in TEXTS:
        if doc_id not in (12, 13, None):
            assert ids[doc_id] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    packed = packing.pack(pieces.drop("ids")).collect()
    assert len(packed) == pieces.count()
    places = defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
    for place in places.values():
        at = 0
        for offset, length in sorted(place):
            assert offset == at
            at += length
        assert at <= 2048


def test_best_fit_takes_the_fullest_sequence_that_has_room():
    lengths = np.random.default_rng(2).integers(1, 101, 2000)
    sequences, offsets = packing.best_fit_decreasing(lengths, 100)
    rooms = []
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fits = [r for r in rooms if r >= lengths[k]]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - lengths[k])
    assert sequences.max() + 1 == len(rooms)
    ends = defaultdict(int)
    for s, o, n in sorted(zip(sequences.tolist(), offsets.tolist(), lengths.tolist(), strict=True)):
        assert o == ends[s]
        ends[s] += n
    assert max(ends.values()) <= 100


def test_shards_hold_whole_groups(spark):
    texts = [*TEXTS, *[(100 + k, f"text number {k} " * (k % 7 + 1)) for k in range(300)]]
    rows = sharding.shard_by_bytes(documents(spark, texts), 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    shards, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r.shard].append(r)
        groups[r.size, r.text_crc32].add(r.shard)
    assert all(len(g) == 1 for g in groups.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = sorted(sum(r.size for r in s) for s in shards.values())
    assert sizes[-1] == 2 * 15001 and sizes[-2] - sizes[0] < 200
    assert sharding.shard_by_bytes(documents(spark, [])).count() == 0


def test_largest_shard_is_as_small_as_any_cut_allows():
    rng = random.Random(4)
    for _ in range(300):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        best = {0: 0}
        for _ in range(shards):
            reach = {}
            for start, worst in best.items():
                for end in range(start, len(sizes) + 1):
                    value = max(worst, sum(sizes[start:end]))
                    reach[end] = min(value, reach.get(end, value))
            best = reach
        cuts = sharding.minimax_cuts(sizes, shards)
        assert len(cuts) == shards and cuts[-1] == len(sizes) and cuts == sorted(cuts)
        assert max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts, strict=False)) == best[len(sizes)]
