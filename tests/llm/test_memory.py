import os
import platform
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from fungo.llm.bpe import Encoder
from fungo.llm.tables import load_standard_vocabulary
from fungo.llm.tasks import release_memory


def test_encoding_full_batch_has_bounded_peak_memory():
    encoder = Encoder(load_standard_vocabulary())
    texts = pa.array([b"a long fly ball to left " * 80] * 2_100)
    tracemalloc.start()
    try:
        n_encoded = sum(ids.size for _, ids in encoder.encode(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_encoded == len(texts) and peak_bytes < 25 * 2**20


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other allocators cannot be trimmed"
)
def test_release_memory_reduces_rss_of_fragmented_heap():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    buffers = [bytearray(b"x") * 2**16 for _ in range(1_000)]
    buffers = buffers[49::50]
    rss_before = get_rss_bytes()
    release_memory()
    assert len(buffers) == 20 and rss_before - get_rss_bytes() > 40 * 2**20
