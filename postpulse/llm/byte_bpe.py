"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

tiktoken splits a text with a regular expression and merges bytes within each
match. Its regex engine needs memory and stack in proportion to a text, and
fails on very long runs of white space. Long texts are therefore cut first at
places no match can span, which leaves the ids unchanged:

* before a space that follows a letter or digit;
* around a very long run of white space, which is one match without its last
  character and is merged directly.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import whole_text

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at a time, more where no safe boundary follows.
CHUNK_CHARS = 100_000
#: Ids a task gathers before it passes them on; a text's own ids stay together.
IDS_AT_A_TIME = 250_000
#: White space as the split pattern sees it (Unicode White_Space).
_SPACES = "\t\n\x0b\x0c\r \x85\xa0  -     　"
_LONG_SPACES = re.compile(f"[{_SPACES}]{{1000,}}")
_SAFE_BOUNDARY = re.compile(r"(?<=[^\W_])(?= )")


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The bytes of a tiktoken rank file, from any storage Spark reads. A
    vocabulary is about a megabyte, so tasks carry it with them."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file, built once in each Python process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
    )


def safe_chunks(text: str, chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Cut ``text`` where no match of the split pattern can span the cut."""
    start = 0
    while len(text) - start > chars:
        cut = _SAFE_BOUNDARY.search(text, start + chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encoded_chunks(enc: tiktoken.Encoding, text: str, chars: int = CHUNK_CHARS) -> Iterator[list[int]]:
    """The ids of the whole text, some at a time."""
    start = 0
    for run in _LONG_SPACES.finditer(text) if len(text) >= 1000 else ():
        # Before other text, a run leaves its last character to the next match.
        end = run.end() - (run.end() < len(text))
        for chunk in safe_chunks(text[start:run.start()], chars):
            yield enc.encode_ordinary(chunk)
        yield enc._encode_single_piece(text[run.start():end])
        start = end
    for chunk in safe_chunks(text[start:], chars):
        yield enc.encode_ordinary(chunk)


def encode(enc: tiktoken.Encoding, text: str, chars: int = CHUNK_CHARS) -> list[int]:
    """The ids tiktoken gives for the whole text, without special tokens."""
    ids: list[int] = []
    for chunk in encoded_chunks(enc, text, chars):
        ids += chunk
    return ids


def id_arrays(enc: tiktoken.Encoding, texts: Iterable[pa.StringScalar], most: int = IDS_AT_A_TIME) -> Iterator[pa.ListArray]:
    """The ids of every text, in arrays that end once they hold ``most`` ids.

    A list of Python's integers takes about nine times the memory of the ids, so
    only one chunk of a text is ever held as such a list.
    """
    ids, ends = array("i"), array("i", [0])
    for text in texts:
        for chunk in encoded_chunks(enc, text.as_py()):
            ids.extend(chunk)
        ends.append(len(ids))
        if len(ids) >= most:
            yield pa.ListArray.from_arrays(np.asarray(ends), np.asarray(ids))
            ids, ends = array("i"), array("i", [0])
    if len(ends) > 1:
        yield pa.ListArray.from_arrays(np.asarray(ends), np.asarray(ids))


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and the token ids (``ids``, an int array) of every document.

    Null and empty texts have no ids. Repeated rows are each encoded; other
    columns are ignored.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoding(ranks)
        for texts in batches:
            yield from id_arrays(enc, texts)

    return docs.select("doc_id", ids(whole_text()).alias("ids"))


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and the ``bytes`` that the ids of every document stand for.

    Bytes, since ids cut at any place need not be valid UTF-8.
    """

    @F.pandas_udf("binary")
    def raw(ids: pd.Series) -> pd.Series:
        enc = encoding(ranks)
        return pd.Series([enc.decode_bytes(row) for row in ids], dtype=object)

    return encoded.select("doc_id", raw(F.coalesce("ids", F.array().cast("array<int>"))).alias("bytes"))


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by
    spaces) and ``decoded_sha256`` (of the decoded bytes). The ids stay within
    the task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        enc = encoding(ranks)
        rows = []
        for text in texts:
            ids = encode(enc, text)
            rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(enc.decode_bytes(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests(whole_text()).alias("digests")).select("doc_id", "digests.*")
