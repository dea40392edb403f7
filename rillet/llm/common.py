"""What several operators share: tables kept in the shared folder, hashed word shingles, bounded caches."""

from __future__ import annotations

import gc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from rillet.session import run_folder
from rillet.tables import table_path

# A-Z in lower case; all other bytes as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SHINGLE_WORDS = 5
# Odd multipliers that tell apart the places of a word in a shingle.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                   0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
# Texts that a task holds as Python strings at a time.
TEXTS = 512
# Longer words are rare, but text without spaces is one word, and keeping it would keep whole documents.
LONGEST_KEPT = 64


class Kept(dict):
    """Results of ``make`` by argument, started afresh when ``limit`` of them are kept.

    Results of arguments longer than ``LONGEST_KEPT`` are not kept, which bounds the bytes.
    """

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(key) > LONGEST_KEPT:
            return self.make(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


_tool: dict = {}


def tool(make: Callable, *args):
    """``make(*args)``, made once per Python worker and shared by its tasks.

    A worker serves many jobs.  It holds one tool at a time, so what an earlier job kept is
    let go when another kind of tool is asked for.
    """
    key = (make, args)
    if key not in _tool:
        _tool.clear()
        _tool[key] = make(*args)
    return _tool[key]


def forget_tools() -> None:
    """Let go of what an earlier job kept in this Python worker; for jobs that need no tool."""
    if _tool:
        _tool.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps, and retries after a lost executor, start from these files.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Shingles:
    """Sets of word shingles as sorted distinct 64-bit hashes.

    Words are what stands between ASCII white space, with A-Z in lower case.  A text with
    fewer than five words has one shingle, one without words has none.
    """

    def __init__(self) -> None:
        self.words = Kept(xxhash.xxh3_64_intdigest, 250_000)

    def of(self, text: str) -> np.ndarray:
        words = text.encode().translate(LOWER).split()
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        count = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
        total = np.zeros(count, np.uint64)
        for place in range(min(len(words), SHINGLE_WORDS)):
            total += hashes[place:place + count] * PLACES[place]
        return np.unique(mix(total))
