"""Check that workers return memory freed by an operator to the OS. All texts are synthetic."""

import resource
from pathlib import Path

import pyarrow as pa
import pytest

from termloom.llm import blocks, memory
from termloom.llm.exact_dedup import drop_exact_duplicates
from termloom.llm.substring_dedup import remove_repeated_words


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()


def test_releases_freed_memory_from_fragmented_heap():
    live_buffers = []

    def fragment_heap(batches):
        buffers = [b"x" * 50_000 + bytes([n % 256]) for n in range(2000)]
        live_buffers.extend(buffers[::100])
        yield pa.record_batch({"resident": [resident_bytes()]})

    [batch] = memory.with_memory_release(fragment_heap)(iter([]))
    assert batch["resident"][0].as_py() - resident_bytes() > 80_000_000


@pytest.mark.parametrize("operator", [drop_exact_duplicates, remove_repeated_words])
def test_operators_release_worker_memory(spark, monkeypatch, tmp_path, operator):
    marker_file = tmp_path / "released"
    for module in (blocks, memory):
        monkeypatch.setattr(module, "release_freed_memory", marker_file.touch)
    docs = spark.range(4).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    assert len(operator(docs).collect()) == 4 and marker_file.exists()
