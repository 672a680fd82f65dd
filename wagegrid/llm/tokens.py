"""BPE encoding and decoding through tables of distinct words and pieces.

Spark deals the texts out; each task splits them at white space, which no token crosses, and keeps
a table of the distinct words it has met with their token ids. So the tokenizer sees a word once,
however often it occurs, and the ids of a text are the table's entries in the order of its words.
Decoding looks every id up in the table of pieces. No word leaves its task: a shuffle of all word
occurrences would move several times the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wagegrid.llm.words import PART, Words, releasing, slices, words_of

MOST_WORDS = 400_000  # distinct words a task remembers before it starts its table anew
WORDS_AT_ONCE = 4096  # words given to the tokenizer together; its results take far more room than their ids


class WordTable:
    """Token ids of the distinct words met so far."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.codes = np.array([], np.uint64)  # sorted; a dict would take far more room
        self.rows = np.array([], np.int64)  # place in ``ids`` of each code
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text."""
        words = words_of(texts)
        codes, sample, place = np.unique(words.code, return_index=True, return_inverse=True)
        if len(self.codes) > MOST_WORDS:
            self.clear()
        at = np.searchsorted(self.codes, codes)
        fresh = np.searchsorted(self.codes, codes, "right") == at
        rows = np.empty(len(codes), np.int64)
        rows[~fresh] = self.rows[at[~fresh]]
        rows[fresh] = len(self.ids) + np.arange(fresh.sum())
        self.codes = np.insert(self.codes, at[fresh], codes[fresh])
        self.rows = np.insert(self.rows, at[fresh], rows[fresh])
        new = sample[fresh]
        parts = [new[i:i + WORDS_AT_ONCE] for i in range(0, len(new), WORDS_AT_ONCE)]
        self.ids = pa.concat_arrays([self.ids, *(self._ids_of(words, part) for part in parts)])
        each = self.ids.take(pa.array(rows[place]))
        ends = each.offsets.to_numpy()[words.first - words.first[0]]
        return pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), each.flatten())

    def _ids_of(self, words: Words, rows: np.ndarray) -> pa.Array:
        spelled = [words.buffer[s:e].tobytes().decode() for s, e in zip(words.start[rows], words.end[rows])]
        found = self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)
        return pa.array([e.ids for e in found], pa.list_(pa.int32()))


def _encode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    table = WordTable(tokenizer)
    for batch in batches:
        for at, part in slices(batch.column("text"), PART):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)), table.encode(part)],
                                             ["doc_id", "ids"])


def _pieces(model: str) -> pa.Array:
    """The text of every token id."""
    tokenizer = Tokenizer.from_str(model)
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder, whose text is their pieces with spaces between")
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())


def _decode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    pieces = _pieces(model)
    for batch in batches:
        ids = batch.column("ids")
        spelled = pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pc.binary_join(spelled, " ")],
                                         ["doc_id", "ids", "decoded"])


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, read on the driver and sent with the tasks (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) of each row of ``docs``, as the tokenizer whose JSON is ``model`` encodes the whole
    text without adding special tokens. The tokenizer must drop white space between words. A null
    or empty text has no ids. Other columns of ``docs`` are not read."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: releasing(_encode(batches, model)), f"doc_id {kind}, ids array<int>")


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, decoded): ``encode_texts`` and the text that the ids decode to, special tokens
    included, in one pass."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: releasing(_decode(_encode(batches, model), model)), f"doc_id {kind}, ids array<int>, decoded string")


def run_token_digests(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text they decode to."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = encode_and_decode(spark.read.parquet(f"{source_dir}/documents.parquet"), read_tokenizer(path))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
