"""Writing a corpus as files of token ids, and reading them back.

Documents are put in order of their ids, encoded, and packed into shards of
bounded size.  Each shard is one compressed file that holds a wavelet matrix
(see ``wavelet``): single tokens, counts and occurrences can be looked up in it.
A table beside the files says which documents a shard holds and how long they
are.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.common import file_system, read_table
from tillpoint.llm.token_counts import byte_letters
from tillpoint.llm.wavelet import WaveletMatrix
from tillpoint.session import run_dir

SHARD_TOKENS = 4_000_000
"""Tokens after which a shard is closed; only a longer document makes a larger one."""

REMEMBERED = 1_000_000
"""Words whose ids a worker keeps at once."""

TOGETHER = 200
"""Texts that are encoded at once."""

# Printable ASCII and Western European letters: normal forms leave them alone, and lower case is one letter for one.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
SPECIAL = "<|"
"""How the strings of special tokens start."""

INDEX = "part long, number long, path string, n_tokens long, doc_ids array<long>, lengths array<long>"


class WordEncoder:
    """Encodes texts with a vocabulary that never merges across white space, each distinct word once.

    Most words need no more of the library than its merges: if the vocabulary only
    lower-cases them, splits them by a pattern and writes bytes as letters, this is
    done here.  All new pieces then merge in one call, and the vocabulary's mark for
    the end of a piece tells their ids apart.  Other words go through the library as
    a whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        spec = json.loads(self.tokenizer.to_str())
        self.split = self._split_pattern(spec)
        vocabulary, mark = self.merges.get_vocab(), spec["model"].get("end_of_word_suffix")
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[number for token, number in vocabulary.items() if mark and token.endswith(mark)]] = True
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self.letters = {code: "".join(letters[byte] for byte in chr(code).encode()) for code in range(0xC0, 0x100)}
        self.known: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def _split_pattern(spec: dict) -> regex.Pattern | None:
        """The pattern that splits words, or None where the vocabulary does more than is done here."""
        normal = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if normal != ["NFC", "Replace", "Lowercase"] or [step["type"] for step in steps] != ["Split", "ByteLevel"]:
            return None
        white_space = spec["normalizer"]["normalizers"][1]["pattern"] == {"Regex": r"\s+"}
        matches = steps[0]["behavior"] == "Removed" and steps[0]["invert"]
        bare = not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
        marked = all(token["content"].startswith(SPECIAL) for token in spec["added_tokens"])
        closed = bool(spec["model"].get("end_of_word_suffix"))
        # Runs of letters must be pieces as a whole: what is tried before them starts with an apostrophe.
        pattern = steps[0]["pattern"]["Regex"]
        before, letters, _ = pattern.partition(r"[\p{L}]+|")
        whole = letters and all(part.startswith("'") for part in before.split("|") if part)
        return regex.compile(pattern) if white_space and matches and bare and marked and closed and whole else None

    def _merge(self, pieces: str) -> list[bytes]:
        """Ids of every piece in a string of pieces with spaces between them."""
        if not pieces:
            return []
        coded = self.merges.encode_batch_fast([pieces], add_special_tokens=False)[0]
        ids = np.array(coded.ids, dtype="<u4")
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers."""
        split = [text.split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        new, letters, cut, others = set().union(*split).difference(self.known), [], [], []
        for word in new:
            if self.split and word.isalpha():
                letters.append(word)
                continue
            text = word.decode("utf-8", "replace")
            if self.split and PLAIN.fullmatch(text) and SPECIAL not in text:
                cut.append((word, self.split.findall(text.lower())))
            else:
                others.append((word, text))
        self.known.update(zip(letters, self._merge(b" ".join(letters).lower().decode()), strict=True))
        pieces = list({piece for _, found in cut for piece in found}.difference(self.pieces))
        self.pieces.update(zip(pieces, self._merge(" ".join(pieces).translate(self.letters)), strict=True))
        self.known.update((word, b"".join(map(self.pieces.__getitem__, found))) for word, found in cut)
        coded = self.tokenizer.encode_batch_fast([text for _, text in others], add_special_tokens=False)
        self.known.update((word, np.array(code.ids, dtype="<u4").tobytes()) for (word, _), code in zip(others, coded))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> DataFrame:
    """Write the ids of all documents under ``path``; returns the table of shards, kept beside them.

    Documents are ordered by ``doc_id`` (NULL first), equal ids by a hash of
    their text.  Each text is encoded whole and followed by ``end_id``; a NULL
    or empty text is the end id alone.  An empty table writes no shard.
    A task that runs again writes new files; only those of the run that
    counted are listed.
    """
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    end = np.array([end_id], dtype="<u4").tobytes()
    names = [field.split()[0] for field in INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = _encoder(vocabulary).encode, TaskContext.get().partitionId()
        store, folder = file_system(path)
        store.create_dir(folder)
        ids, texts, size, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex[:8]}.wavelet"
            with store.open_output_stream(f"{folder}/{name}") as file:
                file.write(WaveletMatrix.build(np.frombuffer(b"".join(texts), dtype="<u4")).to_bytes())
            row = [part, number, f"{path}/{name}", size, ids, [len(text) // 4 for text in texts]]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                coded = encode([text.as_py() or b"" for text in some.column(1)])
                for doc_id, text in zip(some.column(0).to_pylist(), coded):
                    ids.append(doc_id)
                    texts.append(text + end)
                    size += len(texts[-1]) // 4
                    if size >= SHARD_TOKENS:
                        yield close()
                        ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield close()

    rows.mapInArrow(write, INDEX).write.parquet(f"{path}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{path}/index")


def read_token_files(shards: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian, binary)."""
    base = F.sum("n_tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = shards.select("part", "number", "n_tokens").select("part", "number", (base - F.col("n_tokens")).alias("base"))
    listed = shards.join(placed, ["part", "number"]).select("path", "base", "doc_ids", "lengths")
    # A given number keeps Spark from merging these few but heavy rows into one task.
    listed = listed.repartition(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                path, start, doc_ids, lengths = (column[row].as_py() for column in batch.columns)
                store, name = file_system(path)
                with store.open_input_file(name) as file:
                    tokens = WaveletMatrix.from_bytes(file.read()).tokens().astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                for low in range(0, len(doc_ids), 1000):
                    part = slice(low, low + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[part], pa.int64()), pa.array(starts[part] + start), pa.array(lengths[part], pa.int64()),
                        pa.array([tokens[a:b].tobytes() for a, b in zip(starts[part], ends[part])], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def run_write_token_files(spark: SparkSession, folder: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode all documents into token files and list what the files hold.

    The vocabulary defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_token_files(read_table(spark, folder, "documents"), run_dir(spark, "token-files"), path, end_id)
    return read_token_files(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
