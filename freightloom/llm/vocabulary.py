"""Helpers shared by both tokenization operators for locating a vocabulary file and broadcasting it to executors."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKEN_ID = np.dtype("<i4")
MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


@dataclass
class Vocabulary:
    """The contents of a vocabulary file and the object each worker lazily builds from them.

    A worker caches a broadcast value for as long as its tasks use it, so ``loaded`` is built once for consecutive
    tasks and released when the worker moves on to another job.
    """

    text: str
    build: Callable[[str], Any]

    @cached_property
    def loaded(self) -> Any:
        return self.build(self.text)


def broadcast_vocabulary(
    spark: SparkSession, path: str, build: Callable[[str], Any]
) -> Broadcast:
    """Broadcast a local file as a ``Vocabulary``. The file does not need to exist on the executors."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary.")
    return spark.sparkContext.broadcast(
        Vocabulary(Path(path).read_text(encoding="utf-8"), build)
    )
