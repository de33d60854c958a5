"""Token files come back as they were written."""

import os
import time
from zlib import compress, crc32

import numpy as np
import pytest

from feedsmith.llm import token_coding


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 9000])
def test_ids_survive_coding(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, token_coding.ID_LIMIT, n), rng.zipf(1.3, n) % 50_000, np.arange(n) % 7, np.zeros(n, int)):
        assert (token_coding.decode_blocks(token_coding.encode_blocks(ids)) == ids).all()


def test_repeated_ids_take_less_room_than_random_ones():
    rng = np.random.default_rng(1)
    size = lambda ids: sum(len(b[3]) for b in token_coding.encode_blocks(ids))
    random = rng.integers(0, 50_000, 8000)
    assert size(np.tile(random[:300], 27)) < size(random) / 2.5 and size(random) < 2.1 * len(random)
    assert size(rng.zipf(1.5, 8000) % 50_000) < len(random)


def test_coding_takes_little_longer_than_deflating():
    def seconds(work):
        spent = []
        for _ in range(3):
            start = time.process_time()
            work()
            spent.append(time.process_time() - start)
        return min(spent)

    ids = np.random.default_rng(1).zipf(1.3, 600 * token_coding.BLOCK) % 50_000
    coding = seconds(lambda: token_coding.decode_blocks(token_coding.encode_blocks(ids)))
    assert coding < 4 * seconds(lambda: compress(ids.astype("<u4").tobytes()))


def test_blocks_of_any_lengths_are_read_together():
    rng = np.random.default_rng(2)
    parts = [rng.zipf(1.3, n) % 50_000 for n in (3000, 1, 2048, 700)]
    blocks = [b for x in parts for b in token_coding.encode_blocks(np.append(x, 49_999))]
    assert (token_coding.decode_blocks(blocks) == np.concatenate([np.append(x, 49_999) for x in parts])).all()


def test_damaged_blocks_and_large_ids_are_refused():
    first, second = token_coding.encode_blocks(np.arange(3000) % 1000)
    with pytest.raises(ValueError, match="damaged"):
        token_coding.decode_blocks([first, (*second[:3], bytes([second[3][0] ^ 1]) + second[3][1:])])
    assert (token_coding.decode_blocks([second]) == (np.arange(3000) % 1000)[2048:]).all()
    with pytest.raises(ValueError, match="below"):
        token_coding.encode_blocks(np.array([token_coding.ID_LIMIT]))
